SELECT product_key, product.product_number, product.category,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS buyer_count,
       max(order_date) AS last_order_date,
       rank() OVER (PARTITION BY product.category ORDER BY total_sales DESC NULLS LAST) AS category_rank
FROM ${gold_dim_products} product LEFT JOIN ${gold_fact_sales} USING (product_key)
GROUP BY product_key, product.product_number, product.category
