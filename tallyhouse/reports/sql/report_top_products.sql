SELECT country, year(order_date)::INT AS order_year,
       row_number() OVER (PARTITION BY country, order_year ORDER BY sum(sales_amount) DESC, product_key)::INT
           AS position,
       product_key, product_number, sum(sales_amount)::BIGINT AS total_sales,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY country, order_year), 0) AS sales_share
FROM ${star}
WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL
GROUP BY country, order_year, product_key, product_number
QUALIFY position <= 10
