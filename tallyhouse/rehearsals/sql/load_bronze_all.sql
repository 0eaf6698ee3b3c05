SELECT source_system, table_name, file_name, 'SUCCESS' AS status, records AS rows_loaded,
       row_number() OVER (ORDER BY file_path) + (SELECT coalesce(max(log_id), 0) FROM file_processing_log) AS log_id
FROM ${waiting_files}
QUALIFY is_valid
