-- The watermark of each silver table, 1900-01-01 if it has none.
SELECT table_name, coalesce(last_loaded_timestamp, TIMESTAMP '1900-01-01') AS watermark
FROM (SELECT 'silver.' || name AS table_name FROM ${feed_list})
LEFT JOIN etl_watermark USING (table_name)
