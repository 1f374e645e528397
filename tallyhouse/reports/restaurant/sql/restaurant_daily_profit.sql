-- uses: current_ingredient_use, current_assignments
WITH terms AS (
    SELECT created_at AS moment, item_price::DECIMAL(38, 2) * quantity AS takings
    FROM current_orders LEFT JOIN current_items USING (item_id)
    UNION ALL BY NAME
    SELECT created_at AS moment, weight * unit_price AS food FROM current_ingredient_use
    UNION ALL BY NAME
    SELECT work_date AS moment, length_seconds * hourly_rate AS rate_seconds FROM current_assignments
)
SELECT moment::DATE AS business_date, coalesce(sum(takings), 0) AS revenue, coalesce(sum(food), 0) AS ingredient_cost,
       coalesce(sum(rate_seconds), 0)::DOUBLE / 3600 AS labor_cost,
       revenue::DOUBLE - ingredient_cost - labor_cost AS profit
FROM terms
GROUP BY business_date
