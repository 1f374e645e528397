-- uses: customer_order_counts
SELECT customer_id, first_name, last_name, order_count
FROM shop_customers
JOIN customer_order_counts USING (customer_id)
WHERE order_count > 100
