-- uses: loyalty_tier_bands
WITH history AS (
    SELECT DISTINCT order_id, customer_id, year(order_date)::INT AS order_year
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), standings AS (
    SELECT customer_id, active.order_year,
           count(*) FILTER (history.order_year < active.order_year) AS at_start,
           count(*) FILTER (history.order_year <= active.order_year) AS at_end
    FROM (SELECT DISTINCT customer_id, order_year FROM history) AS active
    JOIN history USING (customer_id)
    GROUP BY ALL
)
SELECT order_year, coalesce(earlier.customer_type, 'None') AS from_type, later.customer_type AS to_type,
       count(*) AS customers
FROM standings
LEFT JOIN loyalty_tier_bands AS earlier ON at_start BETWEEN earlier.least_orders AND earlier.most_orders
JOIN loyalty_tier_bands AS later ON at_end BETWEEN later.least_orders AND later.most_orders
GROUP BY ALL
