WITH items AS ${basket_items}, twos AS (
    SELECT a.basket, a.item AS product_1, b.item AS product_2
    FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2) >= 5
), threes AS (
    SELECT a.*, b.product_2 AS product_3, count(*) OVER (PARTITION BY product_1, a.product_2, product_3) AS order_count
    FROM twos a JOIN twos b USING (basket, product_1)
    WHERE a.product_2 < b.product_2
    QUALIFY order_count >= 5
)
SELECT DISTINCT product_1, product_2, product_3, NULL AS product_4, order_count FROM threes
UNION ALL
SELECT product_1, product_2, a.product_3, b.product_3, count(*)
FROM threes a JOIN threes b USING (basket, product_1, product_2)
WHERE a.product_3 < b.product_3
GROUP BY ALL
HAVING count(*) >= 5
