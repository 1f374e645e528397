-- uses: state_modes
SELECT delivery_state, shipping_mode, mode_orders AS orders_ds_sm, state_orders AS orders_ds,
       (SELECT count(*) FROM shop_orders) AS total_orders,
       ((2000 * mode_orders + state_orders) // (2 * state_orders) * 0.1)::DECIMAL(4, 1) AS ds_ratio_percent
FROM state_modes
WHERE state_customers > 100
