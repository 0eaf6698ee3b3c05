WITH delta AS (SELECT *, 0 AS batch FROM crm_prd_info),
     versions AS (SELECT *, NULL AS dwh_create_date FROM ${cleaned_products})
SELECT * EXCLUDE (dwh_create_date) FROM ${closed_versions}
