-- One cleaned row per number and `batch` of `delta`, and every row without a number.
SELECT batch,
       translate(cid, '-', '') AS cid,
       coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[trim(cntry, ' ')],
                nullif(trim(cntry, ' '), ''), 'n/a') AS cntry
FROM (
    FROM delta
    QUALIFY cid IS NULL OR 1 = row_number() OVER (
        PARTITION BY batch, translate(cid, '-', '')
        ORDER BY ingestion_timestamp DESC, file_source DESC, cid DESC, cntry DESC NULLS LAST)
)
