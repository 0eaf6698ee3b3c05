WITH marks AS (SELECT map(list(table_name), list(watermark)) AS of_table FROM ${silver_watermarks}),
     old_keys AS (
         WITH crm_cust_info AS (
                  FROM crm_cust_info WHERE ingestion_timestamp <= (SELECT of_table['silver.crm_cust_info'] FROM marks)),
              crm_prd_info AS (
                  FROM crm_prd_info WHERE ingestion_timestamp <= (SELECT of_table['silver.crm_prd_info'] FROM marks))
         FROM ${merged_keys})
SELECT dimension, source_id, old_keys.surrogate_key AS old_key, new_keys.surrogate_key AS new_key
FROM old_keys FULL JOIN ${merged_keys} new_keys USING (dimension, source_id)
WHERE old_key IS DISTINCT FROM new_key
