-- The totals of `fact` over the rows whose customer and product are known.
SELECT country, category, subcategory, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM fact
WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
GROUP BY ALL
