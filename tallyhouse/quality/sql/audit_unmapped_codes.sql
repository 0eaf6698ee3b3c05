WITH codes (table_name, column_name, sent, known, ingestion_timestamp) AS (
    SELECT 'bronze.crm_cust_info', 'cst_material_status', cst_material_status, ['s', 'm'], ingestion_timestamp
    FROM crm_cust_info
    UNION ALL SELECT 'bronze.crm_cust_info', 'cst_gndr', cst_gndr, ['f', 'm'], ingestion_timestamp
    FROM crm_cust_info
    UNION ALL SELECT 'bronze.crm_prd_info', 'prd_line', prd_line, ['m', 'r', 's', 't'], ingestion_timestamp
    FROM crm_prd_info
    UNION ALL SELECT 'bronze.erp_cust_az12', 'gen', gen, ['f', 'female', 'm', 'male'], ingestion_timestamp
    FROM erp_cust_az12
    UNION ALL SELECT 'bronze.erp_loc_a101', 'cntry', cntry, [], ingestion_timestamp
    FROM erp_loc_a101
    WHERE length(regexp_replace(cntry, '[ \t\xA0]', '', 'g')) <= 3 AND trim(cntry, ' ') NOT IN ('DE', 'US', 'USA')
)
SELECT table_name, column_name, trim(sent, ' ') AS code, count(*) AS row_count,
       min(ingestion_timestamp) AS first_seen_at, max(ingestion_timestamp) AS last_seen_at
FROM codes
WHERE code NOT IN ('', 'n/a') AND NOT list_contains(known, lower(code))
GROUP BY ALL
