-- The files that the next load would try, with their verdict.
FROM ${ingest_discover_files} JOIN ${ingest_validate_files} USING (file_path) WHERE decision IN ('new', 'retry')
