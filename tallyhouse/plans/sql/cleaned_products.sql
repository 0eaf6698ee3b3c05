-- One cleaned row per id and `batch` of the raw rows in `delta`, and every row without an id; no end dates yet.
SELECT batch, prd_id,
       translate(prd_key[:5], '-', '_') AS cat_id,
       prd_key[7:] AS prd_key,
       prd_nm,
       ifnull(prd_cost, 0) AS prd_cost,
       coalesce(MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}[lower(trim(prd_line, ' '))],
       'n/a')
           AS prd_line,
       prd_start_dt::DATE AS prd_start_dt
FROM (
    FROM delta
    QUALIFY prd_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY batch, prd_id
        ORDER BY ingestion_timestamp DESC, file_source DESC, prd_key DESC NULLS LAST, prd_nm DESC NULLS LAST,
                 prd_cost DESC NULLS LAST, prd_line DESC NULLS LAST, prd_start_dt DESC NULLS LAST,
                 prd_end_dt DESC NULLS LAST)
)
