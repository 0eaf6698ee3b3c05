SELECT (3 - bit_count(grouping(category, subcategory, product_line)))::INT AS depth, category, subcategory,
       product_line,
       count(*) AS line_count, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM ${star}
WHERE product_key IS NOT NULL
GROUP BY ROLLUP (category, subcategory, product_line)
HAVING count(*) > 0
