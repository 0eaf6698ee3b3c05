WITH bought AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month FROM ${purchases}
), active AS (
    SELECT DISTINCT customer_id, (order_month + to_months(unnest(range(6))::INT))::DATE AS month FROM bought
), states AS (
    SELECT customer_id, month, bool_or(now) AS is_active, bool_or(NOT now) AS was_active,
           month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM (SELECT *, true AS now FROM active
          UNION ALL SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE, false FROM active)
    GROUP BY customer_id, month
)
SELECT month,
       count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS returned_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers,
       count(*) FILTER (is_active) AS active_customers
FROM states
WHERE month <= (SELECT max(order_month) FROM bought)
GROUP BY month
