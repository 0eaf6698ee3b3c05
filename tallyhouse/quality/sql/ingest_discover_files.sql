SELECT file_path, file_name, source_system, table_name,
       CASE WHEN table_name IS NULL THEN 'ignored'
            WHEN count(*) FILTER (status = 'SUCCESS') > 0 THEN 'skipped'
            WHEN count(status) > 0 THEN 'retry'
            ELSE 'new' END AS decision
FROM ${assigned_files}
LEFT JOIN file_processing_log USING (source_system, table_name, file_name)
GROUP BY file_path, file_name, source_system, table_name
