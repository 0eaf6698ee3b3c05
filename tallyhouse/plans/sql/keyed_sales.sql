-- Every row of `sales` with all columns of its rows in `dim_products` and `dim_customers`.
WITH lines (order_number, product, customer, order_date, shipping_date, due_date, sales_amount, quantity, price) AS (
    FROM sales
)
FROM lines
LEFT JOIN dim_products ON product_number = product
LEFT JOIN dim_customers ON customer_id = customer
