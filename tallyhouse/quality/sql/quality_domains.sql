WITH customers AS ${gold_dim_customers}, products AS ${gold_dim_products}, cells (check_name, value) AS (
    SELECT 'first_name', first_name FROM customers
    UNION ALL SELECT 'last_name', last_name FROM customers
    UNION ALL SELECT 'country', country FROM customers
    UNION ALL SELECT 'marital_status', marital_status FROM customers
    UNION ALL SELECT 'gender', gender FROM customers
    UNION ALL SELECT 'product_name', product_name FROM products
    UNION ALL SELECT 'product_line', product_line FROM products
    UNION ALL SELECT 'maintenance_required', maintenance_required FROM products
), rules (check_name, shortest, allowed) AS (
    VALUES ('first_name', 0, NULL), ('last_name', 0, NULL), ('country', 4, NULL), ('product_name', 0, NULL),
           ('marital_status', 0, ['Single', 'Married']), ('gender', 0, ['Female', 'Male']),
           ('product_line', 0, ['Mountain', 'Road', 'Other Sales', 'Touring']),
           ('maintenance_required', 0, ['Yes', 'No'])
)
SELECT check_name,
       count(cells.check_name) AS checked_rows,
       checked_rows - count(nullif(value, 'n/a')) AS unknown_rows,
       count(*) FILTER (value != 'n/a' AND (
           value != trim(value, ' ' || chr(9) || chr(160)) OR length(value) < shortest
               OR NOT list_contains(allowed, value)
       )) AS violations
FROM rules LEFT JOIN cells USING (check_name)
GROUP BY check_name
