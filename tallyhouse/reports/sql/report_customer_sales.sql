SELECT customer_key, customer_id, country,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       total_sales / nullif(order_count, 0) AS average_order_value
FROM ${gold_dim_customers} LEFT JOIN ${gold_fact_sales} USING (customer_key)
GROUP BY customer_key, customer_id, country
