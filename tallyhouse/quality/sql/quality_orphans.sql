WITH sales AS ${load_silver_sales}
SELECT dimension, missing_value, count(*) AS line_count, sum(sls_sales)::BIGINT AS total_sales,
       min(sls_order_dt) AS first_order_date
FROM (
    SELECT 'customer' AS dimension, sls_cust_id::TEXT AS missing_value, sls_sales, sls_order_dt
    FROM sales ANTI JOIN ${gold_dim_customers} ON customer_id = sls_cust_id
    UNION ALL
    SELECT 'product', sls_prd_key, sls_sales, sls_order_dt
    FROM sales ANTI JOIN ${gold_dim_products} ON product_number = sls_prd_key
)
GROUP BY ALL
