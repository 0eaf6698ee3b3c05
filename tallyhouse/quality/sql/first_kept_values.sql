-- One row per keyed row of `customers`, `products` and `sales` and column that keeps its first value.
SELECT 'silver.crm_cust_info' AS table_name, [cst_id::TEXT] AS key_parts, batch, 'cst_create_date' AS column_name,
       cst_create_date::TEXT AS value
FROM customers WHERE cst_id IS NOT NULL
UNION ALL
SELECT 'silver.crm_prd_info', [prd_id::TEXT], batch,
       unnest(['cat_id', 'prd_key', 'prd_start_dt']), unnest([cat_id, prd_key, prd_start_dt::TEXT])
FROM products WHERE prd_id IS NOT NULL
UNION ALL
SELECT 'silver.crm_sales_details', [sls_ord_num, sls_prd_key], batch,
       unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']), unnest([sls_order_dt, sls_ship_dt, sls_due_dt])::TEXT
FROM sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
