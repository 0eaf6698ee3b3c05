WITH delta AS (SELECT *, 0 AS batch FROM erp_px_cat_g1v2)
SELECT * EXCLUDE (batch) FROM ${cleaned_categories}
