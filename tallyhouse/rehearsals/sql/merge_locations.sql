WITH bronze AS (SELECT *, 'silver.erp_loc_a101' AS table_name FROM erp_loc_a101), delta AS ${merge_sides}
SELECT * EXCLUDE (batch), batch AS dwh_create_date
FROM ${cleaned_locations}
QUALIFY cid IS NULL OR batch = max(batch) OVER (PARTITION BY cid)
