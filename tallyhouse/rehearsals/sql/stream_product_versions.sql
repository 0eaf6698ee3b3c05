WITH delta AS (SELECT *, ingestion_timestamp AS batch FROM crm_prd_info)
SELECT * EXCLUDE (dwh_create_date) FROM ${upserted_products}
