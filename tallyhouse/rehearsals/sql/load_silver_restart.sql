WITH states AS ${silver_states}
SELECT 'failed' AS phase, table_name, rows_before AS silver_rows, written_before AS last_written, watermark FROM states
UNION ALL
SELECT 'restarted', table_name, rows_after, written_after, greatest(watermark, TIMESTAMP '2025-04-01') FROM states
UNION ALL
SELECT 'next', table_name, rows_after, written_after, greatest(watermark, TIMESTAMP '2025-04-02') FROM states
