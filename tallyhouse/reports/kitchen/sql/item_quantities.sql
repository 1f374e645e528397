SELECT product_id, item_name, item_cat, sum(quantity)::BIGINT AS order_quantity
FROM order_lines
LEFT JOIN products USING (product_id)
GROUP BY ALL
