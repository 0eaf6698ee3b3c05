WITH bronze AS (SELECT *, 'silver.crm_cust_info' AS table_name FROM crm_cust_info), delta AS ${merge_sides}
SELECT * EXCLUDE (batch) REPLACE (
           if(cst_id IS NULL, cst_create_date, first_value(cst_create_date) OVER sides) AS cst_create_date),
       batch AS dwh_create_date
FROM ${cleaned_customers}
WINDOW sides AS (PARTITION BY cst_id ORDER BY batch)
QUALIFY cst_id IS NULL OR lead(batch) OVER sides IS NULL
