SELECT product_id, count(*) AS line_count
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING line_count > 200
