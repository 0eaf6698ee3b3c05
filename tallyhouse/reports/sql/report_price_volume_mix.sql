WITH yearly AS (
    SELECT category, product_number, year(order_date)::INT AS order_year,
           sum(sales_amount) AS sales, sum(quantity) AS units
    FROM ${star}
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL AND quantity > 0
    GROUP BY ALL
), compared AS (
    SELECT coalesce(now.category, before.category) AS category,
           coalesce(now.order_year, before.order_year + 1) AS order_year,
           now.sales, now.units, before.sales AS prior_sales, before.units AS prior_units
    FROM yearly now
    FULL JOIN yearly before ON now.category IS NOT DISTINCT FROM before.category
          AND now.product_number = before.product_number AND now.order_year = before.order_year + 1
), summed AS (
    SELECT category, order_year,
           coalesce(sum(prior_sales), 0)::BIGINT AS prior_year_sales,
           coalesce(sum((units - prior_units) * prior_sales // prior_units), 0)::BIGINT AS volume_effect,
           coalesce(sum(sales) FILTER (prior_units IS NULL), 0)::BIGINT AS new_products,
           coalesce(-sum(prior_sales) FILTER (units IS NULL), 0)::BIGINT AS lost_products,
           coalesce(sum(sales), 0)::BIGINT AS total_sales
    FROM compared
    WHERE order_year <= (SELECT max(order_year) FROM yearly)
    GROUP BY ALL
)
SELECT category, order_year, prior_year_sales,
       total_sales - prior_year_sales - volume_effect - new_products - lost_products AS price_effect,
       volume_effect, new_products, lost_products, total_sales
FROM summed
