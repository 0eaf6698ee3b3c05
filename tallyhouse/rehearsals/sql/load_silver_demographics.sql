WITH delta AS (SELECT *, 0 AS batch FROM erp_cust_az12)
SELECT * EXCLUDE (batch) FROM ${cleaned_demographics}
