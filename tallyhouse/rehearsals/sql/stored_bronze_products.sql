-- The raw product versions that silver had read before the run.
FROM crm_prd_info
WHERE ingestion_timestamp <= (SELECT watermark FROM ${silver_watermarks} WHERE table_name = 'silver.crm_prd_info')
