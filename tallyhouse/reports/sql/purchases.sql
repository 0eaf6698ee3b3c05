-- The sales lines that have a customer, an order and an order date.
SELECT sls_cust_id AS customer_id, sls_ord_num AS order_number, sls_order_dt AS order_date, sls_sales AS amount
FROM ${load_silver_sales}
WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL
