WITH versions AS ${load_silver_products}
SELECT prd_id AS product_id, cat_id AS category_id, prd_key AS product_number, prd_start_dt AS start_date,
       CASE WHEN prd_start_dt IS NULL THEN 'undated'
            WHEN prd_end_dt < prd_start_dt THEN 'never_valid'
            WHEN prd_end_dt IS NULL
                 AND (SELECT count(*) FROM versions o WHERE o.prd_key = v.prd_key AND o.prd_end_dt IS NULL) > 1
                THEN 'doubles_sales'
       END AS finding
FROM versions v
WHERE finding IS NOT NULL
