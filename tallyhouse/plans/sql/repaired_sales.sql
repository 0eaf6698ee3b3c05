-- The rows of `raw_sales` with real dates and repaired amounts.
SELECT * REPLACE (
    if(sls_order_dt BETWEEN 1e7 AND 1e8, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
    if(sls_ship_dt BETWEEN 1e7 AND 1e8, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
    if(sls_due_dt BETWEEN 1e7 AND 1e8, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
    coalesce(sls_quantity * abs(sls_price::BIGINT), if(sls_sales > 0, sls_sales, NULL)) AS sls_sales
)
FROM raw_sales
