SELECT category, maintenance_required, count(*) AS product_count, count(*) - count(lines) AS unsold_products,
       avg(cost) AS average_cost, sum(amount)::BIGINT AS total_sales, sum(units)::BIGINT AS total_quantity
FROM ${gold_dim_products}
LEFT JOIN (
    SELECT product_key, count(*) AS lines, sum(sales_amount) AS amount, sum(quantity) AS units FROM ${star} GROUP BY ALL
) USING (product_key)
GROUP BY ALL
