WITH files AS (
    SELECT 'bronze.' || name AS table_name, file_source, min(ingestion_timestamp) AS loaded_at, count(*) AS row_count,
           list(content ORDER BY content) AS contents
    FROM ${bronze_rows}
    GROUP BY ALL
)
SELECT table_name, file_source,
       first_value(file_source) OVER (PARTITION BY table_name, contents ORDER BY loaded_at, file_source)
           AS original_file,
       row_count
FROM files
QUALIFY file_source != original_file
