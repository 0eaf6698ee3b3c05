WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS orders FROM ${basket_items})
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders
HAVING count(*) >= 5
