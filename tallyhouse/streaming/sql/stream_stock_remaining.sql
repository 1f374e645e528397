-- uses: line_ingredients
SELECT ing_id, ing_name, coalesce(used, 0)::BIGINT AS ordered_weight,
       ing_weight::BIGINT * stock_packs - ordered_weight AS remaining_weight,
       remaining_weight IS NULL OR remaining_weight <= 0 AS reorder
FROM ingredient
LEFT JOIN (SELECT ing_id, sum(weight) AS used FROM line_ingredients GROUP BY ALL) USING (ing_id)
