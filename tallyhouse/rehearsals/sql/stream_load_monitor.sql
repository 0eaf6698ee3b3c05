WITH raw_sales AS (SELECT *, sls_sales AS stated_sales FROM crm_sales_details)
SELECT ingestion_timestamp::DATE AS load_date,
       count(*) AS row_count,
       count(*) FILTER (sls_ord_num IS NULL OR sls_prd_key IS NULL) AS keyless_rows,
       count(*) FILTER (sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL) AS bad_date_rows,
       count(*) FILTER (sls_sales IS DISTINCT FROM stated_sales) AS repaired_rows
FROM ${repaired_sales}
GROUP BY ALL
