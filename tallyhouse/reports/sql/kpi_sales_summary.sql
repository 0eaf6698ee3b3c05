SELECT sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_units_sold,
       avg(price) AS average_price,
       sum(price::BIGINT * quantity) / nullif(sum(quantity) FILTER (price IS NOT NULL), 0) AS weighted_price
FROM ${star}
