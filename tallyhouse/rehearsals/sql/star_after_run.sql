-- Like merged_star, once the waiting files have been appended to bronze.
-- A table whose watermark is past the run time does not see them.
WITH due AS (
         SELECT replace(table_name, 'silver.', 'bronze.') AS table_name
         FROM ${silver_watermarks}
         WHERE watermark < TIMESTAMP '2025-04-01'),
     landing_files AS (SELECT file_path, file_content FROM ${assigned_files} SEMI JOIN due USING (table_name)),
     erp AS ${load_bronze_erp},
     crm_cust_info AS (FROM crm_cust_info UNION ALL FROM ${load_bronze_customers}),
     crm_prd_info AS (FROM crm_prd_info UNION ALL FROM ${load_bronze_products}),
     crm_sales_details AS (FROM crm_sales_details UNION ALL FROM ${load_bronze_sales}),
     erp_cust_az12 AS (
         FROM erp_cust_az12 UNION ALL
         SELECT cid, bdate, gen, ingestion_timestamp, file_source FROM erp WHERE table_name = 'bronze.erp_cust_az12'),
     erp_loc_a101 AS (
         FROM erp_loc_a101 UNION ALL
         SELECT cid, cntry, ingestion_timestamp, file_source FROM erp WHERE table_name = 'bronze.erp_loc_a101'),
     erp_px_cat_g1v2 AS (
         FROM erp_px_cat_g1v2 UNION ALL
         SELECT id, cat, subcat, maintainance, ingestion_timestamp, file_source
         FROM erp WHERE table_name = 'bronze.erp_px_cat_g1v2')
FROM ${merged_star}
