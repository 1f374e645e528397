SELECT DISTINCT delivery_state, max(order_date) OVER state AS last_order, min(order_date) OVER state AS first_order
FROM shop_orders
WINDOW state AS (PARTITION BY delivery_state)
