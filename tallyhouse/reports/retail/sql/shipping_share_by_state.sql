-- uses: state_modes
SELECT delivery_state, shipping_mode, state_orders AS nr_of_orders_ds, mode_orders AS nr_of_orders,
       share_label AS ds_ratio_percent
FROM state_modes
ORDER BY delivery_state, shipping_mode NULLS FIRST
