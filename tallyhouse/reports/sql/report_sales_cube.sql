SELECT grouping(order_year, country, category, product_line)::INT AS rolled_up, order_year, country, category,
       product_line,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count
FROM (SELECT *, year(order_date)::INT AS order_year FROM ${star})
WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
GROUP BY CUBE (order_year, country, category, product_line)
HAVING count(*) > 0
