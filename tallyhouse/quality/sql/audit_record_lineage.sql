WITH raw (table_name, record_key, line_key, created, ingestion_timestamp, file_source) AS (
         SELECT 'silver.crm_cust_info', cst_id::TEXT, NULL, cst_create_date, ingestion_timestamp, file_source
         FROM crm_cust_info
         UNION ALL SELECT 'silver.crm_prd_info', prd_id::TEXT, NULL, NULL, ingestion_timestamp, file_source
         FROM crm_prd_info
         UNION ALL SELECT 'silver.crm_sales_details', sls_ord_num, sls_prd_key, NULL, ingestion_timestamp, file_source
         FROM crm_sales_details
         UNION ALL SELECT 'silver.erp_cust_az12', regexp_replace(cid, '^NAS', ''), NULL, NULL, ingestion_timestamp,
                          file_source
         FROM erp_cust_az12
         UNION ALL SELECT 'silver.erp_loc_a101', replace(cid, '-', ''), NULL, NULL, ingestion_timestamp, file_source
         FROM erp_loc_a101
         UNION ALL SELECT 'silver.erp_px_cat_g1v2', id, NULL, NULL, ingestion_timestamp, file_source
         FROM erp_px_cat_g1v2),
     ranked AS (
         SELECT *, ingestion_timestamp > watermark AS in_source,
                rank() OVER (ORDER BY created DESC NULLS FIRST, ingestion_timestamp DESC, file_source DESC) AS place
         FROM raw JOIN ${silver_watermarks} USING (table_name)
         WHERE ingestion_timestamp <= greatest(watermark, TIMESTAMP '2025-04-01') AND record_key IS NOT NULL
           AND (line_key IS NOT NULL OR table_name != 'silver.crm_sales_details'))
SELECT table_name, record_key, line_key,
       first(file_source ORDER BY in_source, place) AS inserted_file,
       first(ingestion_timestamp ORDER BY in_source, place) AS inserted_load,
       first(file_source ORDER BY in_source DESC, place) AS written_file,
       first(ingestion_timestamp ORDER BY in_source DESC, place) AS written_load,
       count(*) AS bronze_rows, count(DISTINCT file_source) AS file_count
FROM ranked
GROUP BY ALL
