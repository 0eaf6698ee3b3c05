WITH delta AS (SELECT *, ingestion_timestamp AS batch FROM crm_cust_info WHERE cst_id IS NOT NULL),
     customers AS (
         SELECT * REPLACE (first_value(cst_create_date) OVER loads AS cst_create_date)
         FROM ${cleaned_customers}
         WINDOW loads AS (PARTITION BY cst_id ORDER BY batch)
         QUALIFY lead(batch) OVER loads IS NULL),
     demographics AS ${load_silver_demographics},
     locations AS ${load_silver_locations}
SELECT * EXCLUDE (customer_key) FROM ${customer_dimension}
