-- The rows of `bronze` in two batches, named by the time at which silver stores them: up to the watermark, and since.
SELECT bronze.* EXCLUDE (table_name),
       if(ingestion_timestamp <= watermark, watermark, TIMESTAMP '2025-04-01') AS batch
FROM bronze JOIN ${silver_watermarks} USING (table_name)
WHERE ingestion_timestamp <= greatest(watermark, TIMESTAMP '2025-04-01')
