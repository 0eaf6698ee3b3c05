WITH stored AS (
    SELECT 'bronze.' || name AS table_name, file_source AS file_name, count(*) AS stored_rows
    FROM ${bronze_rows} GROUP BY ALL
), logged AS (
    FROM file_processing_log log
    SEMI JOIN ${feed_list} feed ON table_name = 'bronze.' || name AND log.source_system = feed.source_system
)
SELECT table_name, file_name,
       CASE WHEN status IS NULL THEN 'not_logged'
            WHEN stored_rows > 0 AND status != 'SUCCESS' THEN 'not_success'
            WHEN status = 'SUCCESS' AND rows_loaded > 0 AND stored_rows IS NULL THEN 'rows_missing'
            WHEN status = 'SUCCESS' AND rows_loaded != coalesce(stored_rows, 0) THEN 'count_differs' END AS finding,
       coalesce(stored_rows, 0) AS bronze_rows,
       rows_loaded AS logged_rows
FROM stored FULL JOIN logged USING (table_name, file_name)
WHERE finding IS NOT NULL
