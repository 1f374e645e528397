-- uses: current_orders, current_items
WITH addresses AS (
    SELECT v[1]::BIGINT AS add_id, v[2] AS delivery_address1, v[3] AS delivery_address2, v[4] AS delivery_city,
           v[5] AS delivery_zipcode
    FROM export_lines
    WHERE file_name = 'address.csv' AND is_current
)
SELECT row_id, order_id, item_price, quantity, item_cat, item_name, created_at, addresses.* EXCLUDE (add_id), delivery
FROM current_orders
LEFT JOIN current_items USING (item_id)
LEFT JOIN addresses USING (add_id)
