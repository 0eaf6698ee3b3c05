-- Per silver table: its watermark, and its size and last write before and after the merge.
SELECT table_name, watermark, coalesce(rows_before, 0) AS rows_before, written_before,
       coalesce(rows_after, 0) AS rows_after, written_after, coalesce(rows_written, 0) AS rows_written
FROM ${silver_watermarks}
LEFT JOIN (
    SELECT table_name, count(*) AS rows_before, max(dwh_create_date) AS written_before FROM ${stored_rows} GROUP BY ALL
) USING (table_name)
LEFT JOIN (
    SELECT table_name, count(*) AS rows_after, max(dwh_create_date) AS written_after,
           count(*) FILTER (dwh_create_date > watermark) AS rows_written
    FROM ${merged_rows} JOIN ${silver_watermarks} USING (table_name)
    GROUP BY ALL
) USING (table_name)
