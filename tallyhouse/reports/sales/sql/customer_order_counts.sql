SELECT customer_id, count(order_id) AS order_count
FROM shop_customers
LEFT JOIN shop_orders USING (customer_id)
GROUP BY ALL
