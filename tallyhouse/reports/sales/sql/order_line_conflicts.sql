SELECT order_id, count(*) AS line_count, count(DISTINCT created_at) AS time_values,
       count(DISTINCT delivery) AS delivery_values, count(DISTINCT customer_id) AS customer_values,
       line_count - count(DISTINCT [product_id::TEXT, quantity::TEXT, sale_price::TEXT]) AS repeated_lines
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING time_values > 1 OR delivery_values > 1 OR customer_values > 1 OR repeated_lines > 0
