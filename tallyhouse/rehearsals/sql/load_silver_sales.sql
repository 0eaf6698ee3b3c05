WITH delta AS (SELECT *, 0 AS batch FROM crm_sales_details)
SELECT * EXCLUDE (batch) FROM ${cleaned_sales}
