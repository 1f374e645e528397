-- Each order line once, with the customer of its order.
SELECT buyers.customer_id, product_id, sale_price::DECIMAL(38, 2) * quantity AS line_value
FROM order_lines
JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE customer_id IS NOT NULL) AS buyers USING (order_id)
