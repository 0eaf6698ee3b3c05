-- The deduplicated and repaired rows of each `batch` of `delta`.
WITH raw_sales AS ${deduplicated_sales}
SELECT * EXCLUDE (ingestion_timestamp, file_source) FROM ${repaired_sales}
