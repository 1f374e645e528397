SELECT shop_customers.*
FROM shop_customers
JOIN shop_orders USING (customer_id)
GROUP BY ALL
HAVING count(*) FILTER (year(order_date) = 2024) > 20
