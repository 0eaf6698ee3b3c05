-- The product table after merging each `batch` of `delta` in turn.
WITH versions AS (
    SELECT * REPLACE (
               if(prd_id IS NULL, cat_id, first_value(cat_id) OVER batches) AS cat_id,
               if(prd_id IS NULL, prd_key, first_value(prd_key) OVER batches) AS prd_key,
               if(prd_id IS NULL, prd_start_dt, first_value(prd_start_dt) OVER batches) AS prd_start_dt),
           batch AS dwh_create_date
    FROM ${cleaned_products}
    WINDOW batches AS (PARTITION BY prd_id ORDER BY batch)
    QUALIFY prd_id IS NULL OR lead(batch) OVER batches IS NULL
)
FROM ${closed_versions}
