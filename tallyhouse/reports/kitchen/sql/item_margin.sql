-- uses: item_unit_cost
SELECT product_id, item_name, sum(quantity)::BIGINT AS units_sold,
       sum(sale_price::DECIMAL(38, 2) * quantity) AS revenue,
       units_sold * any_value(unit_cost) FILTER (priced_rows = recipe_rows) AS ingredient_cost,
       revenue::DOUBLE - ingredient_cost AS margin,
       margin / nullif(revenue, 0)::DOUBLE + 0 AS margin_pct
FROM order_lines
JOIN item_unit_cost USING (product_id)
WHERE quantity IS NOT NULL AND sale_price IS NOT NULL
GROUP BY product_id, item_name
