SELECT shop_orders.customer_id, sum(sale_price::DECIMAL(38, 2) * quantity) AS order_value
FROM shop_orders
JOIN order_lines USING (order_id)
SEMI JOIN products USING (product_id)
WHERE year(order_date) = 2024
GROUP BY ALL
HAVING order_value > 250000
