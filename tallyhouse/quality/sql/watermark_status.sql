SELECT table_name, watermark,
       count(*) FILTER (ingestion_timestamp > watermark) AS pending_rows,
       count(DISTINCT file_source) FILTER (ingestion_timestamp > watermark) AS pending_files,
       min(ingestion_timestamp) FILTER (ingestion_timestamp > watermark) AS oldest_pending,
       max(ingestion_timestamp) AS newest_ingestion
FROM ${silver_watermarks}
LEFT JOIN ${bronze_rows} ON table_name = 'silver.' || name
GROUP BY ALL
