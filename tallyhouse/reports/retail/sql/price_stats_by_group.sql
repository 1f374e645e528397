-- The mean is rounded in whole cents, because dividing decimals would give a double.
WITH price_lists AS (
    SELECT group_id, list(product_price) AS prices, count(product_price) AS n,
           (100 * sum(product_price))::HUGEINT AS cents
    FROM products
    GROUP BY ALL
)
SELECT group_id,
       list_sum(prices)::DECIMAL(38, 2) AS total_price,
       ((sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_price,
       list_min(prices) AS min_price,
       list_max(prices) AS max_price
FROM price_lists
