SELECT attempt, table_name,
       CASE WHEN attempt < due THEN 'failed'
           WHEN attempt = due AND valid_files > 0 THEN 'loaded' ELSE 'idle' END AS outcome,
       if(attempt = 1, invalid_files, 0) AS invalid_files,
       if(attempt = due, valid_files, 0) AS files_loaded,
       if(attempt = due, valid_records, 0) AS rows_loaded
FROM (SELECT *, if(invalid_files > 0, 2, 1) AS due, unnest([1, 2]) AS attempt FROM ${waiting_totals})
