-- The rows of `versions`, each ended by the next version of its product.
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       lead(prd_start_dt) OVER (
           PARTITION BY cat_id, prd_key
           ORDER BY prd_start_dt NULLS LAST, prd_id NULLS LAST, prd_nm NULLS LAST, prd_cost, prd_line, dwh_create_date
       ) - 1 AS prd_end_dt,
       dwh_create_date
FROM versions
