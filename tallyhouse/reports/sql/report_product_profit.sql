SELECT product_key, product_number, cost,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity::BIGINT * cost)::BIGINT AS total_cost,
       total_sales - total_cost AS profit, profit / nullif(total_sales, 0) AS margin
FROM ${star}
WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL
GROUP BY product_key, product_number, cost
