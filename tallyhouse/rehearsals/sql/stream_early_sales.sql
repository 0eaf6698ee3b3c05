SELECT sls_cust_id AS customer_id, count(*) AS early_rows, min(ingestion_timestamp) AS first_sale_at,
       customer_arrived_at,
       (customer_arrived_at::DATE - first_sale_at::DATE)::INT AS waited_days
FROM crm_sales_details
LEFT JOIN (SELECT cst_id, min(ingestion_timestamp) AS customer_arrived_at FROM crm_cust_info GROUP BY ALL)
       ON cst_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL AND (customer_arrived_at IS NULL OR ingestion_timestamp < customer_arrived_at)
GROUP BY sls_cust_id, customer_arrived_at
