SELECT *,
       row_number() OVER history AS order_index,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
       (sum(order_sales) OVER history)::BIGINT AS lifetime_sales
FROM (
    SELECT customer_id, order_number, min(order_date) AS order_date, coalesce(sum(amount), 0)::BIGINT AS order_sales
    FROM ${purchases}
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_number)
