WITH cells AS (
    UNPIVOT (SELECT COLUMNS('customer_(key|id|number)')::TEXT FROM ${gold_dim_customers}) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT COLUMNS('product_(key|id|number)')::TEXT FROM ${gold_dim_products}) ON COLUMNS(*)
)
SELECT name AS check_name,
       coalesce(sum(holders), 0)::BIGINT AS checked_rows,
       count(*) FILTER (holders > 1) AS violations,
       coalesce(sum(holders) FILTER (holders > 1), 0)::BIGINT AS affected_rows
FROM unnest(['customer_key', 'customer_id', 'customer_number', 'product_key', 'product_id', 'product_number'])
    checks (name)
LEFT JOIN (SELECT name, count(*) AS holders FROM cells GROUP BY name, value) USING (name)
GROUP BY name
