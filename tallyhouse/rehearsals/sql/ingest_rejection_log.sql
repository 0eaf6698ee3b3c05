SELECT file_path, table_name, records, bad_records, first_bad_line, fault,
       if(modified_at < TIMESTAMP '2025-03-15', TIMESTAMP '2025-03-15', TIMESTAMP '2025-04-01') AS first_rejected_at
FROM ${waiting_files} JOIN landing_files USING (file_path)
WHERE NOT is_valid
