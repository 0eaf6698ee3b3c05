SELECT country, gender, marital_status,
       CASE WHEN age < 30 THEN 'under 30' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
           WHEN age >= 60 THEN '60+'
            ELSE 'n/a' END AS age_band,
       count(DISTINCT customer.customer_key) AS customer_count, count(DISTINCT fact.customer_key) AS buyer_count,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, date_sub('year', birthdate, DATE '2025-04-01') AS age FROM ${gold_dim_customers}) customer
LEFT JOIN ${gold_fact_sales} fact USING (customer_key)
GROUP BY ALL
