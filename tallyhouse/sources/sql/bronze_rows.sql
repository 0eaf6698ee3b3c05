-- The rows of all six bronze tables, their feed columns as JSON.
SELECT name, ingestion_timestamp, file_source,
       json_merge_patch(content, '{"ingestion_timestamp": null, "file_source": null}')::TEXT AS content
FROM (
    SELECT 'crm_cust_info' AS name, ingestion_timestamp, file_source, to_json(t) AS content FROM crm_cust_info t
    UNION ALL SELECT 'crm_prd_info', ingestion_timestamp, file_source, to_json(t) FROM crm_prd_info t
    UNION ALL SELECT 'crm_sales_details', ingestion_timestamp, file_source, to_json(t) FROM crm_sales_details t
    UNION ALL SELECT 'erp_cust_az12', ingestion_timestamp, file_source, to_json(t) FROM erp_cust_az12 t
    UNION ALL SELECT 'erp_loc_a101', ingestion_timestamp, file_source, to_json(t) FROM erp_loc_a101 t
    UNION ALL SELECT 'erp_px_cat_g1v2', ingestion_timestamp, file_source, to_json(t) FROM erp_px_cat_g1v2 t
)
