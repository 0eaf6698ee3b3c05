-- The fields of every record that the next load would append.
SELECT files.table_name, fields, TIMESTAMP '2025-04-01' AS ingestion_timestamp, files.file_name AS file_source
FROM ${waiting_files} files JOIN ${landing_records} USING (file_path)
WHERE is_valid
