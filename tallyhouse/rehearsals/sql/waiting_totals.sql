-- Per bronze table: its invalid and valid waiting files, and the records of the valid ones.
SELECT name, table_name,
       count(*) FILTER (NOT is_valid) AS invalid_files,
       count(*) FILTER (is_valid) AS valid_files,
       coalesce(sum(records) FILTER (is_valid), 0)::BIGINT AS valid_records
FROM (SELECT name, 'bronze.' || name AS table_name FROM ${feed_list})
LEFT JOIN ${waiting_files} USING (table_name)
GROUP BY ALL
