-- The rows of all six silver tables after a first load, their business columns as JSON.
SELECT table_name, content::TEXT AS content
FROM (
    SELECT 'silver.crm_cust_info' AS table_name, to_json(t) AS content FROM ${load_silver_customers} t
    UNION ALL SELECT 'silver.crm_prd_info', to_json(t) FROM ${load_silver_products} t
    UNION ALL SELECT 'silver.crm_sales_details', to_json(t) FROM ${load_silver_sales} t
    UNION ALL SELECT 'silver.erp_cust_az12', to_json(t) FROM ${load_silver_demographics} t
    UNION ALL SELECT 'silver.erp_loc_a101', to_json(t) FROM ${load_silver_locations} t
    UNION ALL SELECT 'silver.erp_px_cat_g1v2', to_json(t) FROM ${load_silver_categories} t
)
