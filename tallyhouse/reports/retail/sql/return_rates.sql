SELECT delivery_state, shipping_mode,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (returned) AS returned_orders,
       count(DISTINCT order_id) FILTER (returned AND next_order_free) AS free_orders,
       returned_orders / count(DISTINCT order_id) AS return_rate
FROM shop_orders
LEFT JOIN order_lines USING (order_id)
GROUP BY delivery_state, shipping_mode
