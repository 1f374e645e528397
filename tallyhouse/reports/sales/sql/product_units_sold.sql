SELECT product_id, sum(quantity)::BIGINT AS units_sold
FROM products
LEFT JOIN order_lines USING (product_id)
GROUP BY ALL
