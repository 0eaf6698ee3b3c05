WITH lines AS (
    SELECT sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales FROM ${load_silver_sales} WHERE sls_ship_dt >= sls_order_dt
), calendar AS (
    SELECT unnest(generate_series(min(sls_order_dt), max(sls_ship_dt), INTERVAL 1 DAY))::DATE AS backlog_date FROM lines
), open_days AS (
    SELECT *, unnest(range(sls_order_dt, sls_ship_dt, INTERVAL 1 DAY))::DATE AS backlog_date FROM lines
)
SELECT backlog_date, count(sls_order_dt) AS open_lines, coalesce(sum(sls_sales), 0)::BIGINT AS open_sales,
       count(*) FILTER (sls_due_dt < backlog_date) AS overdue_lines
FROM calendar LEFT JOIN open_days USING (backlog_date)
GROUP BY ALL
