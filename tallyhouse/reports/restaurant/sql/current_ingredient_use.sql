-- Every current order line with each row of its recipe, or with nulls if it has none.
-- uses: current_orders, current_items
WITH recipes AS (
    SELECT v[2] AS sku, v[3] AS ing_id, v[4]::BIGINT AS per_unit
    FROM export_lines
    WHERE file_name = 'recipe.csv' AND is_current
), ingredients AS (
    SELECT v[1] AS ing_id, v[2] AS ing_name, v[3]::BIGINT AS ing_weight, replace(v[5], ',', '.')::DOUBLE AS ing_price
    FROM export_lines
    WHERE file_name = 'ingredient.csv' AND is_current
)
SELECT created_at, ing_id, ing_name, ing_weight, quantity * per_unit AS weight,
       ing_price / nullif(ing_weight, 0) AS unit_price
FROM current_orders
LEFT JOIN current_items USING (item_id)
LEFT JOIN recipes USING (sku)
LEFT JOIN ingredients USING (ing_id)
