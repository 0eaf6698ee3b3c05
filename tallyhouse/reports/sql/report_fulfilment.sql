SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       avg(shipping_date - order_date) AS average_days, median(shipping_date - order_date) AS median_days,
       count(shipping_date - due_date) AS dated_lines, count(*) FILTER (shipping_date > due_date) AS late_lines,
       late_lines / nullif(dated_lines, 0) AS late_share
FROM ${star}
GROUP BY order_month
