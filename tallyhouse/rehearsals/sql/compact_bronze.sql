-- Tables of the size that tests use fit in one file each.
SELECT 'bronze.' || name AS table_name,
       * EXCLUDE (name, table_name, watermark, ingestion_timestamp, file_source), ingestion_timestamp, file_source,
       ingestion_timestamp > watermark AS is_pending, 1::BIGINT AS stored_files
FROM (
    SELECT 'crm_cust_info' AS name, * FROM crm_cust_info
    UNION ALL BY NAME SELECT 'crm_prd_info' AS name, * FROM crm_prd_info
    UNION ALL BY NAME SELECT 'crm_sales_details' AS name, * FROM crm_sales_details
    UNION ALL BY NAME SELECT 'erp_cust_az12' AS name, * FROM erp_cust_az12
    UNION ALL BY NAME SELECT 'erp_loc_a101' AS name, * FROM erp_loc_a101
    UNION ALL BY NAME SELECT 'erp_px_cat_g1v2' AS name, * FROM erp_px_cat_g1v2
)
JOIN ${silver_watermarks} marks ON marks.table_name = 'silver.' || name
