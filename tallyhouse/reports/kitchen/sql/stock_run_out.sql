-- uses: line_ingredients
WITH use_so_far AS (
    SELECT ing_id, created_at::DATE AS run_out_date,
           sum(weight) OVER (PARTITION BY ing_id ORDER BY created_at::DATE)::BIGINT AS used_weight
    FROM line_ingredients
    WHERE weight IS NOT NULL AND created_at IS NOT NULL
)
SELECT ing_id, ing_name, ing_weight::BIGINT * stock_packs AS total_inv_weight, run_out_date, used_weight
FROM use_so_far
JOIN ingredient USING (ing_id)
WHERE used_weight > total_inv_weight
QUALIFY row_number() OVER (PARTITION BY ing_id ORDER BY run_out_date) = 1
