WITH arrivals AS (
    SELECT cst_id AS customer_id, min(ingestion_timestamp) > any_value(watermark) AS is_new
    FROM crm_cust_info JOIN ${silver_watermarks} ON table_name = 'silver.crm_cust_info'
    WHERE cst_id IS NOT NULL AND ingestion_timestamp <= greatest(watermark, TIMESTAMP '2025-04-01')
    GROUP BY cst_id
)
SELECT customer_id, row_number() OVER (ORDER BY is_new, customer_id) AS customer_key, is_new FROM arrivals
