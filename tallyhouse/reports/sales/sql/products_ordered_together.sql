WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines
          WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0)
)
SELECT a.product_id AS first_product_id, b.product_id AS second_product_id, count(*) AS pair_orders,
       a.orders AS first_orders, b.orders AS second_orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / a.orders / b.orders AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 5
