FROM shop_orders WHERE delivery_state = 'California'
