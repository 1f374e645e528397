-- uses: current_ingredient_use
WITH totals AS (
    SELECT ing_id, ing_name, ing_weight, unit_price, sum(weight)::BIGINT AS ordered_weight
    FROM current_ingredient_use
    GROUP BY ALL
), counts AS (
    SELECT v[1]::BIGINT AS inv_id, v[2] AS ing_id, v[3]::INT AS packs
    FROM export_lines
    WHERE file_name = 'inventory.csv' AND is_current
)
SELECT ing_id, inv_id, ing_name, ordered_weight, ordered_weight * unit_price AS ingredient_cost,
       ing_weight * packs AS total_inv_weight, total_inv_weight - ordered_weight AS remaining_weight,
       if(ing_id IS NULL, NULL, remaining_weight IS NULL OR remaining_weight <= 0) AS reorder
FROM totals
LEFT JOIN counts USING (ing_id)
