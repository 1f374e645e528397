FROM products SEMI JOIN order_lines USING (product_id)
