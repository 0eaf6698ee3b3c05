-- One row per id and `batch` of `delta`, and every row without an id.
SELECT * EXCLUDE (ingestion_timestamp, file_source)
FROM delta
QUALIFY id IS NULL OR 1 = row_number() OVER (
    PARTITION BY batch, id
    ORDER BY ingestion_timestamp DESC, file_source DESC, cat DESC NULLS LAST, subcat DESC NULLS LAST,
             maintainance DESC NULLS LAST)
