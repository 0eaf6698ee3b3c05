SELECT unnest(map_keys(faults)) AS check_name, checked_rows, unnest(map_values(faults)) AS violations
FROM (
    SELECT count(*) AS checked_rows, MAP {
        'order_date_missing': count(*) - count(order_date),
        'shipping_date_missing': count(*) - count(shipping_date),
        'due_date_missing': count(*) - count(due_date),
        'shipped_before_order': count(*) FILTER (shipping_date < order_date),
        'due_before_order': count(*) FILTER (due_date < order_date),
        'ordered_before_customer': count(*) FILTER (order_date < create_date)} AS faults
    FROM ${star}
    UNION ALL
    SELECT count(*), MAP {
        'create_date_missing': count(*) - count(create_date),
        'birthdate_missing': count(*) - count(birthdate),
        'birthdate_implausible': count(*) FILTER (birthdate > DATE '2025-04-01' OR birthdate < DATE '1905-04-01')}
    FROM ${gold_dim_customers}
    UNION ALL
    SELECT count(*), MAP {'start_date_missing': count(*) - count(start_date)} FROM ${gold_dim_products}
)
