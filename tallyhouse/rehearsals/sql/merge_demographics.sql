WITH bronze AS (SELECT *, 'silver.erp_cust_az12' AS table_name FROM erp_cust_az12), delta AS ${merge_sides}
SELECT * EXCLUDE (batch), batch AS dwh_create_date
FROM ${cleaned_demographics}
QUALIFY cid IS NULL OR batch = max(batch) OVER (PARTITION BY cid)
