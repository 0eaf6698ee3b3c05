WITH read_until AS (
         SELECT map(list(table_name), list(greatest(watermark, TIMESTAMP '2025-04-01'))) AS of_table
         FROM ${silver_watermarks}),
     kept AS (
         WITH customers AS (SELECT *, NULL AS batch FROM ${merge_customers}),
              products AS (SELECT *, NULL AS batch FROM ${merge_products}),
              sales AS (SELECT *, NULL AS batch FROM ${merge_sales})
         FROM ${first_kept_values}),
     sent AS (
         WITH customers AS (
                  WITH delta AS (SELECT *, ingestion_timestamp AS batch FROM crm_cust_info) FROM ${cleaned_customers}),
              products AS (
                  WITH delta AS (SELECT *, ingestion_timestamp AS batch FROM crm_prd_info) FROM ${cleaned_products}),
              sales AS (
                  WITH delta AS (SELECT *, ingestion_timestamp AS batch FROM crm_sales_details) FROM ${cleaned_sales})
         FROM ${first_kept_values}
         WHERE batch <= (SELECT of_table FROM read_until)[table_name]
         QUALIFY batch = max(batch) OVER (PARTITION BY table_name, key_parts))
SELECT table_name, array_to_string(key_parts, ' / ') AS business_key, column_name,
       kept.value AS kept_value, sent.value AS ignored_value, sent.batch AS resent_at
FROM kept JOIN sent USING (table_name, key_parts, column_name)
WHERE kept.value IS DISTINCT FROM sent.value
