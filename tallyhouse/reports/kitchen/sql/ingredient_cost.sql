-- uses: line_ingredients
SELECT product_id, item_name, ing_id, ing_name, sum(line_quantity)::BIGINT AS order_quantity, recipe_quantity,
       sum(weight)::BIGINT AS ordered_weight,
       any_value(ing_price::DOUBLE / nullif(ing_weight, 0)) AS unit_cost,
       ordered_weight * unit_cost AS ingredient_cost
FROM line_ingredients
LEFT JOIN ingredient USING (ing_id)
GROUP BY product_id, item_name, ing_id, ing_name, recipe_quantity
