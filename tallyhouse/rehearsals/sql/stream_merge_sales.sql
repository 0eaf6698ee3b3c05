WITH delta AS (SELECT *, ingestion_timestamp AS batch FROM crm_sales_details)
FROM ${upserted_sales}
