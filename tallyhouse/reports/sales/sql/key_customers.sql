SELECT shop_customers.customer_id, first_name, last_name, count(DISTINCT order_id) AS order_count,
       sum(sale_price::DECIMAL(38, 2) * quantity) AS total_value
FROM shop_customers
JOIN shop_orders USING (customer_id)
LEFT JOIN order_lines USING (order_id)
WHERE year(order_date) = 2025
GROUP BY ALL
HAVING order_count >= 5 AND total_value > 10000
ORDER BY total_value DESC
