-- The rows of all six merged tables, their business columns as JSON.
SELECT table_name, dwh_create_date, json_merge_patch(content, '{"dwh_create_date": null}')::TEXT AS content
FROM (
    SELECT 'silver.crm_cust_info' AS table_name, dwh_create_date, to_json(t) AS content FROM ${merge_customers} t
    UNION ALL SELECT 'silver.crm_prd_info', dwh_create_date, to_json(t) FROM ${merge_products} t
    UNION ALL SELECT 'silver.crm_sales_details', dwh_create_date, to_json(t) FROM ${merge_sales} t
    UNION ALL SELECT 'silver.erp_cust_az12', dwh_create_date, to_json(t) FROM ${merge_demographics} t
    UNION ALL SELECT 'silver.erp_loc_a101', dwh_create_date, to_json(t) FROM ${merge_locations} t
    UNION ALL SELECT 'silver.erp_px_cat_g1v2', dwh_create_date, to_json(t) FROM ${merge_categories} t
)
