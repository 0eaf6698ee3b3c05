SELECT file_path,
       count(line_number) AS records,
       count(record.fault) AS bad_records,
       min(line_number) FILTER (record.fault IS NOT NULL) AS first_bad_line,
       arg_min(record.fault, line_number) AS fault,
       bad_records = 0 AS is_valid
FROM ${assigned_files}
LEFT JOIN ${landing_records} record USING (file_path)
WHERE table_name IS NOT NULL
GROUP BY file_path
