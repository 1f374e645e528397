-- uses: current_orders
FROM current_orders
