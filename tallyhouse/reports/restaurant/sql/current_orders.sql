-- uses: export_lines
SELECT v[1]::BIGINT AS row_id, v[2] AS order_id, strptime(v[3], ['%d.%m.%Y %H:%M', '%d.%m.%Y']) AS created_at,
       v[4] AS item_id, v[5]::INT AS quantity, v[6]::BIGINT AS cust_id, v[7] = '1' AS delivery,
       v[8]::BIGINT AS add_id, line_id AS source_line_id
FROM export_lines
WHERE file_name = 'orders.csv' AND is_current
