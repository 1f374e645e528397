SELECT row_id, shop_orders.customer_id, order_id, next_order_free
FROM order_lines
LEFT JOIN shop_orders USING (order_id)
WHERE returned
