SELECT * EXCLUDE (customer_id, shipping_mode),
       (SELECT count(*) FROM shop_orders WHERE delivery_city IS NOT DISTINCT FROM this.delivery_city) AS city_orders,
       (SELECT min(order_date) FROM shop_orders WHERE delivery_state IS NOT DISTINCT FROM this.delivery_state)
           AS first_state_order
FROM shop_orders AS this
