SELECT shipping_mode, count(*) AS nr_of_orders, count(DISTINCT customer_id) AS nr_of_customers
FROM shop_orders
WHERE delivery_city = 'Los Angeles'
GROUP BY ALL
