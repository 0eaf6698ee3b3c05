SELECT phase, table_name,
       (SELECT count(*) FROM ${bronze_rows} b WHERE b.name = t.name) + if(phase = 'stopped', 0, valid_records)
           AS bronze_rows,
       (SELECT count(*) FROM file_processing_log l WHERE l.table_name = t.table_name AND status = 'SUCCESS')
           + if(phase = 'stopped', 0, valid_files) AS logged_files
FROM (SELECT *, unnest(['stopped', 'restarted', 'rerun']) AS phase FROM ${waiting_totals}) t
