SELECT unnest(map_keys(faults)) AS check_name, checked_rows, unnest(map_values(faults)) AS violations
FROM (
    SELECT count(*) AS checked_rows, MAP {
        'quantity_missing': count(*) - count(quantity),
        'price_missing': count(*) - count(price),
        'amount_missing': count(*) - count(sales_amount),
        'quantity_not_positive': count(*) FILTER (quantity <= 0),
        'price_not_positive': count(*) FILTER (price <= 0),
        'amount_not_positive': count(*) FILTER (sales_amount <= 0),
        'amount_inconsistent': count(*) FILTER (sales_amount != quantity::BIGINT * price)} AS faults
    FROM ${star}
)
