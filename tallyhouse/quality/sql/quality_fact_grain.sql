WITH fact AS (FROM ${star} WHERE order_number IS NOT NULL AND product_key IS NOT NULL), sizes (check_name, size) AS (
    SELECT 'fact_product_key', count(*) FROM fact GROUP BY order_number, product_key
    UNION ALL
    SELECT 'fact_product_number', count(*) FROM fact GROUP BY order_number, product_number
    UNION ALL
    SELECT 'feed_load', count(*) FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    GROUP BY sls_ord_num, sls_prd_key, ingestion_timestamp
)
SELECT check_name,
       coalesce(sum(size), 0)::BIGINT AS checked_rows,
       count(*) FILTER (size > 1) AS violations,
       coalesce(sum(size - 1), 0)::BIGINT AS surplus_rows
FROM unnest(['fact_product_key', 'fact_product_number', 'feed_load']) checks (check_name)
LEFT JOIN sizes USING (check_name)
GROUP BY check_name
