-- Orders per state and shipping mode, with the state's orders and customers.
SELECT DISTINCT delivery_state, shipping_mode,
       count(*) OVER (PARTITION BY delivery_state, shipping_mode) AS mode_orders,
       count(*) OVER state AS state_orders,
       count(DISTINCT customer_id) OVER state AS state_customers,
       ((200 * mode_orders + state_orders) // (2 * state_orders)) || '.00 %' AS share_label
FROM shop_orders
WHERE delivery_state IS NOT NULL
WINDOW state AS (PARTITION BY delivery_state)
