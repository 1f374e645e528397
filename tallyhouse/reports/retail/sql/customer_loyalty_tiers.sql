-- uses: loyalty_tier_bands
SELECT customer_id, n AS orders, customer_type
FROM (SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY ALL)
JOIN loyalty_tier_bands ON n BETWEEN least_orders AND most_orders
