SELECT sls_ord_num, sls_prd_key, year(sls_order_dt)::INT AS order_year, sls_price,
       median(sls_price) OVER product_year AS median_price, count(*) OVER product_year AS group_lines
FROM ${load_silver_sales}
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price > 0
WINDOW product_year AS (PARTITION BY sls_prd_key, year(sls_order_dt))
QUALIFY group_lines >= 10 AND (sls_price > 3 * median_price OR sls_price < median_price / 3)
