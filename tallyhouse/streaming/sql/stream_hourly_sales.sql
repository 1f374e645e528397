SELECT date_trunc('hour', created_at) AS hour_start, item_cat, count(*) AS line_count,
       count(*) FILTER (delivery) AS delivery_lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sale_price::DECIMAL(38, 2) * quantity), 0) AS revenue
FROM order_lines
LEFT JOIN products USING (product_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
