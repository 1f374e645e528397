SELECT product_id, item_name, count(recipe_id) AS recipe_rows, count(nullif(ing_weight, 0)) AS priced_rows,
       sum(quantity * (ing_price::DOUBLE / nullif(ing_weight, 0))) AS unit_cost
FROM products
LEFT JOIN recipe ON recipe_id = sku
LEFT JOIN ingredient USING (ing_id)
GROUP BY ALL
