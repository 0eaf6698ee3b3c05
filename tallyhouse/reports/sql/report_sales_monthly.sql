SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count
FROM ${star}
GROUP BY ALL
