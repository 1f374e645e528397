-- uses: line_ingredients
SELECT ing_id, ing_name, sum(weight)::BIGINT AS ordered_weight,
       any_value(ing_weight::BIGINT * stock_packs) AS total_inv_weight,
       total_inv_weight - ordered_weight AS remaining_weight
FROM line_ingredients
LEFT JOIN ingredient USING (ing_id)
GROUP BY ing_id, ing_name
