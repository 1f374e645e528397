FROM shop_orders
WHERE (customer_id < 50 AND delivery_city = 'Los Angeles') OR order_date < DATE '2020-01-01'
