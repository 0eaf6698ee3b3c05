SELECT table_name,
       watermark AS old_watermark,
       (SELECT count(*) FROM ${bronze_rows}
        WHERE 'silver.' || name = table_name
          AND ingestion_timestamp > watermark AND ingestion_timestamp <= TIMESTAMP '2025-04-01') AS delta_rows,
       rows_after - rows_before AS inserted_rows,
       rows_written - inserted_rows AS updated_rows,
       rows_after AS silver_rows,
       greatest(watermark, TIMESTAMP '2025-04-01') AS new_watermark
FROM ${silver_states}
