WITH bronze AS (SELECT *, 'silver.erp_px_cat_g1v2' AS table_name FROM erp_px_cat_g1v2), delta AS ${merge_sides}
SELECT * EXCLUDE (batch), batch AS dwh_create_date
FROM ${cleaned_categories}
QUALIFY id IS NULL OR batch = max(batch) OVER (PARTITION BY id)
