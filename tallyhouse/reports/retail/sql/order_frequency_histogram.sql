WITH frequencies AS (
    SELECT n, count(customer_id) AS part, (SELECT count(DISTINCT customer_id) FROM shop_orders) AS whole
    FROM (SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY ALL)
    GROUP BY n
)
SELECT n AS orders,
       ((2000 * part + whole) // nullif(2 * whole, 0) * 0.1)::DECIMAL(4, 1) AS prc_distribution_of_customers
FROM frequencies
