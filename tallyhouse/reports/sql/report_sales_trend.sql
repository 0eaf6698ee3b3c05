WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sales_amount
    FROM ${star}
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT category,
           unnest((SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM sold))::DATE, 0
    FROM (SELECT DISTINCT category FROM sold)
), monthly AS (
    SELECT category, order_month, sum(sales_amount)::BIGINT AS total_sales
    FROM (FROM sold UNION ALL FROM calendar)
    GROUP BY ALL
)
SELECT *,
       sum(total_sales) OVER (PARTITION BY category, year(order_month) ORDER BY order_month)::BIGINT AS year_to_date,
       sum(total_sales) OVER (PARTITION BY category ORDER BY order_month ROWS 2 PRECEDING)::BIGINT AS trailing_3_months,
       lag(total_sales, 12) OVER (PARTITION BY category ORDER BY order_month) AS prior_year_sales,
       (total_sales - prior_year_sales) / nullif(prior_year_sales, 0) AS growth
FROM monthly
