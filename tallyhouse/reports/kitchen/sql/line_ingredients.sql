-- Every order line with each row of its recipe, or with nulls if it has none.
SELECT product_id, item_name, created_at, ing_id, order_lines.quantity AS line_quantity,
       recipe.quantity AS recipe_quantity, line_quantity::BIGINT * recipe_quantity AS weight
FROM order_lines
LEFT JOIN products USING (product_id)
LEFT JOIN recipe ON recipe_id = sku
