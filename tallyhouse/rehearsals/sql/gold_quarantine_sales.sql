SELECT *, unknown_customer OR unknown_product OR no_order_number OR bad_measures OR bad_dates OR doubled
       AS is_quarantined
FROM (
    SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
           customer_key IS NULL AS unknown_customer,
           product_key IS NULL AS unknown_product,
           regexp_full_match(coalesce(order_number, ''), ' *') AS no_order_number,
           (quantity > 0 AND price > 0 AND sales_amount = quantity::BIGINT * price) IS NOT TRUE AS bad_measures,
           order_date IS NULL OR shipping_date IS NULL OR due_date IS NULL
               OR least(shipping_date, due_date) < order_date AS bad_dates,
           count(order_number || product_number) OVER (PARTITION BY order_number, product_number) > 1 AS doubled
    FROM ${star}
)
