SELECT row_id, order_id, product_price AS item_price, quantity, item_cat, item_name, created_at,
       shop_customers.* EXCLUDE (customer_id, first_name, last_name), delivery
FROM order_lines
LEFT JOIN products USING (product_id)
LEFT JOIN shop_customers USING (customer_id)
