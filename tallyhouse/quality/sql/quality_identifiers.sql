WITH customers AS ${gold_dim_customers}, products AS ${gold_dim_products}, cells (check_name, value) AS (
    SELECT 'customer_id', customer_id::TEXT FROM customers
    UNION ALL SELECT 'customer_number', customer_number FROM customers
    UNION ALL SELECT 'product_id', product_id::TEXT FROM products
    UNION ALL SELECT 'product_number', product_number FROM products
    UNION ALL SELECT 'order_number', order_number FROM ${star}
)
SELECT check_name,
       count(cells.check_name) AS checked_rows,
       checked_rows - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       null_rows + blank_rows AS violations
FROM unnest(['customer_id', 'customer_number', 'product_id', 'product_number', 'order_number']) checks (check_name)
LEFT JOIN cells USING (check_name)
GROUP BY check_name
