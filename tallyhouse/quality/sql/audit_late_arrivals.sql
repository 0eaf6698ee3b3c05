SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       date_diff('month', sls_order_dt, arrived_at)::INT AS months_late,
       count(*) AS line_count,
       sum(sls_sales)::BIGINT AS total_sales,
       sum(count(*)) OVER (PARTITION BY order_month ORDER BY months_late)
           / sum(count(*)) OVER (PARTITION BY order_month)
           AS arrived_share
FROM ${load_silver_sales}
JOIN (SELECT sls_ord_num, sls_prd_key, min(ingestion_timestamp) AS arrived_at FROM crm_sales_details GROUP BY ALL)
     USING (sls_ord_num, sls_prd_key)
WHERE sls_order_dt IS NOT NULL
GROUP BY order_month, months_late
