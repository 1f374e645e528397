WITH granting AS (
    SELECT DISTINCT order_id AS granting_order_id, shop_orders.customer_id, order_date
    FROM order_lines LEFT JOIN shop_orders USING (order_id)
    WHERE returned AND next_order_free AND order_id IS NOT NULL
), followed AS (
    SELECT granting.*,
           CASE WHEN granting.customer_id IS NULL OR granting.order_date IS NULL THEN 'untraceable'
                WHEN count(later.order_id) = 0 THEN 'owed' ELSE 'used' END AS status,
           first(later.order_id ORDER BY later.order_date, later.order_id) AS free_order_id,
           min(later.order_date) AS free_order_date
    FROM granting
    LEFT JOIN shop_orders AS later
        ON later.customer_id = granting.customer_id AND later.order_date > granting.order_date
    GROUP BY granting_order_id, granting.customer_id, granting.order_date
)
SELECT *,
       (SELECT sum(sale_price::DECIMAL(38, 2) * quantity) FROM order_lines WHERE order_id = free_order_id)
           AS free_order_value
FROM followed
