-- uses: customer_loyalty_tiers
SELECT customer_type, count(*) AS customers, sum(orders)::BIGINT AS orders, 1::BIGINT AS stamp_count
FROM customer_loyalty_tiers
WHERE customer_id IS NOT NULL
GROUP BY customer_type
