SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date,
       sls_sales AS sales_amount,
       sls_quantity AS quantity, prd_id AS product_id, prd_start_dt AS version_start, prd_cost AS unit_cost,
       sls_sales - sls_quantity::BIGINT * prd_cost AS profit
FROM (SELECT *, row_number() OVER () AS line FROM ${load_silver_sales})
LEFT JOIN ${load_silver_products}
       ON prd_key = sls_prd_key AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
QUALIFY 1 = row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC)
