WITH delta AS (SELECT *, 0 AS batch FROM erp_loc_a101)
SELECT * EXCLUDE (batch) FROM ${cleaned_locations}
