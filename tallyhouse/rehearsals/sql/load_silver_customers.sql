WITH delta AS (SELECT *, 0 AS batch FROM crm_cust_info)
SELECT * EXCLUDE (batch) FROM ${cleaned_customers}
