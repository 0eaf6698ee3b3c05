-- Per silver table: how many of `old_rows` and `new_rows` it has, and how many only one of the two holds.
WITH removed AS (FROM old_rows EXCEPT ALL FROM new_rows), added AS (FROM new_rows EXCEPT ALL FROM old_rows)
SELECT table_name,
       (SELECT count(*) FROM old_rows r WHERE r.table_name = t.table_name) AS rows_before,
       (SELECT count(*) FROM new_rows r WHERE r.table_name = t.table_name) AS rows_after,
       (SELECT count(*) FROM removed r WHERE r.table_name = t.table_name) AS rows_removed,
       (SELECT count(*) FROM added r WHERE r.table_name = t.table_name) AS rows_added
FROM ${silver_watermarks} t
