-- uses: customer_lines, loyalty_tier_bands
WITH history AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM shop_customers
    LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
), spending AS (
    SELECT customer_id, sum(line_value) AS spent FROM customer_lines GROUP BY ALL
), favorites AS (
    SELECT customer_id, product_id
    FROM customer_lines
    WHERE product_id IS NOT NULL
    GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) = 1
)
SELECT history.*, coalesce(spent, 0) AS total_value, product_id AS top_product_id, customer_type
FROM history
LEFT JOIN spending USING (customer_id)
LEFT JOIN favorites USING (customer_id)
LEFT JOIN loyalty_tier_bands ON order_count BETWEEN least_orders AND most_orders
