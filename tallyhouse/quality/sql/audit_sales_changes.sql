WITH delta AS (
    SELECT *, ingestion_timestamp AS batch FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT sls_ord_num, sls_prd_key, batch AS changed_at,
       lag(sls_cust_id) OVER loads AS old_cust_id, sls_cust_id AS new_cust_id,
       lag(sls_sales) OVER loads AS old_sales, sls_sales AS new_sales,
       lag(sls_quantity) OVER loads AS old_quantity, sls_quantity AS new_quantity,
       lag(sls_price) OVER loads AS old_price, sls_price AS new_price,
       coalesce(new_sales, 0) - coalesce(old_sales, 0) AS sales_change
FROM ${cleaned_sales}
WINDOW loads AS (PARTITION BY sls_ord_num, sls_prd_key ORDER BY batch)
QUALIFY row_number() OVER loads > 1
    AND [old_cust_id, old_sales, old_quantity, old_price]
        IS DISTINCT FROM [new_cust_id, new_sales, new_quantity, new_price]
