-- One cleaned row per number and `batch` of `delta`, and the distinct rows without a number.
SELECT DISTINCT batch, clean_cid AS cid, clean_bdate AS bdate, clean_gen AS gen
FROM (
    FROM ${standardized_demographics}
    QUALIFY cid IS NULL OR 1 = row_number() OVER (
        PARTITION BY batch, clean_cid
        ORDER BY ingestion_timestamp DESC, file_source DESC, cid DESC, bdate DESC NULLS LAST, gen DESC NULLS LAST)
)
