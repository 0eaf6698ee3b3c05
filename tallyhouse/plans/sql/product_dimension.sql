-- The dimension that `products` and `categories` give.
WITH open_versions (product_id, product_number, product_name, category_id, category, subcategory, maintenance_required,
                    cost, product_line, start_date) AS (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintainance, prd_cost, prd_line, prd_start_dt
    FROM products LEFT JOIN categories ON id = cat_id
    WHERE prd_end_dt IS NULL
)
SELECT row_number() OVER (ORDER BY start_date NULLS LAST, product_number NULLS LAST, open_versions) AS product_key, *
FROM open_versions
