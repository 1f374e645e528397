WITH city_customers AS (
    SELECT delivery_city, customer_id, count(*) AS orders FROM shop_orders GROUP BY ALL
)
SELECT delivery_city, count(customer_id) AS nr_of_customers, sum(orders)::BIGINT AS nr_of_orders
FROM city_customers
GROUP BY ALL
HAVING nr_of_orders BETWEEN 5 AND 200
ORDER BY nr_of_customers DESC
