WITH buyers AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(DISTINCT order_number) AS frequency, coalesce(sum(amount), 0)::BIGINT AS monetary
    FROM ${purchases}
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
