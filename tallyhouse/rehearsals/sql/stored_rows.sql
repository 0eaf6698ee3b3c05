-- Like merged_rows, for the six tables as they stood at their watermarks.
WITH marks AS (SELECT map(list(table_name), list(watermark)) AS of_table FROM ${silver_watermarks}),
     crm_cust_info AS (
         FROM crm_cust_info WHERE ingestion_timestamp <= (SELECT of_table['silver.crm_cust_info'] FROM marks)),
     crm_prd_info AS (
         FROM crm_prd_info WHERE ingestion_timestamp <= (SELECT of_table['silver.crm_prd_info'] FROM marks)),
     crm_sales_details AS (
         FROM crm_sales_details WHERE ingestion_timestamp <= (SELECT of_table['silver.crm_sales_details'] FROM marks)),
     erp_cust_az12 AS (
         FROM erp_cust_az12 WHERE ingestion_timestamp <= (SELECT of_table['silver.erp_cust_az12'] FROM marks)),
     erp_loc_a101 AS (
         FROM erp_loc_a101 WHERE ingestion_timestamp <= (SELECT of_table['silver.erp_loc_a101'] FROM marks)),
     erp_px_cat_g1v2 AS (
         FROM erp_px_cat_g1v2 WHERE ingestion_timestamp <= (SELECT of_table['silver.erp_px_cat_g1v2'] FROM marks))
FROM ${merged_rows}
