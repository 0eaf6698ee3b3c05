WITH bronze AS (SELECT *, 'silver.crm_prd_info' AS table_name FROM crm_prd_info), delta AS ${merge_sides}
FROM ${upserted_products}
