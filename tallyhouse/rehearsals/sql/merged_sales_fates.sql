-- The merged sales lines, each with its fate in the merge: inserted, updated or kept.
WITH mark AS (SELECT watermark FROM ${silver_watermarks} WHERE table_name = 'silver.crm_sales_details'),
     stored AS (
         SELECT DISTINCT sls_ord_num, sls_prd_key, true AS was_stored
         FROM crm_sales_details WHERE ingestion_timestamp <= (FROM mark))
SELECT * EXCLUDE (was_stored),
       CASE WHEN dwh_create_date = (FROM mark) THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS fate
FROM ${merge_sales} LEFT JOIN stored USING (sls_ord_num, sls_prd_key)
