-- The surrogate key of every customer id and current product id, once silver is merged.
WITH customers AS ${merge_customers},
     demographics AS ${merge_demographics},
     locations AS ${merge_locations},
     products AS ${merge_products},
     categories AS ${merge_categories}
FROM (
    SELECT 'customer' AS dimension, customer_id AS source_id, customer_key AS surrogate_key FROM ${customer_dimension}
    UNION ALL SELECT 'product', product_id, product_key FROM ${product_dimension}
)
WHERE source_id IS NOT NULL
