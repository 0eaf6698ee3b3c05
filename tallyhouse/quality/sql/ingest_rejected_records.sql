SELECT table_name, file_path, line_number, fault, faulty_column, record
FROM ${ingest_discover_files} JOIN ${landing_records} USING (file_path)
WHERE decision IN ('new', 'retry') AND fault IS NOT NULL
