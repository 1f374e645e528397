-- uses: loyalty_tier_bands
WITH history AS (
    SELECT customer_id, count(DISTINCT order_id) AS n, max(order_date) AS last_order
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, n AS orders, last_order, customer_type
FROM history
JOIN loyalty_tier_bands ON n BETWEEN least_orders AND most_orders
