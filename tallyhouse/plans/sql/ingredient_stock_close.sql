WITH movements AS (
    SELECT ing_id, created_at::DATE AS day, 0 AS delivered, line.quantity::BIGINT * recipe.quantity AS used
    FROM order_lines AS line JOIN products USING (product_id) JOIN recipe ON recipe_id = sku
    UNION ALL
    SELECT ing_id, delivery_date, packs::BIGINT * ing_weight, 0
    FROM ingredient_deliveries JOIN ingredient USING (ing_id)
), months AS (
    SELECT ing_id, date_trunc('month', day)::DATE AS month_start,
           sum(delivered)::BIGINT AS delivered_weight, sum(used)::BIGINT AS used_weight
    FROM movements
    WHERE day IS NOT NULL AND delivered IS NOT NULL AND used IS NOT NULL
    GROUP BY ALL
), closed AS (
    SELECT *, (ing_weight::BIGINT * stock_packs
               + sum(delivered_weight - used_weight) OVER (PARTITION BY ing_id ORDER BY month_start))::BIGINT AS closing
    FROM months JOIN ingredient USING (ing_id)
)
SELECT ing_id, month_start,
       coalesce(lag(closing) OVER (PARTITION BY ing_id ORDER BY month_start), ing_weight::BIGINT * stock_packs)
           AS opening_weight,
       delivered_weight, used_weight, closing AS closing_weight,
       closing * ing_price::DOUBLE / nullif(ing_weight, 0) AS closing_value
FROM closed
