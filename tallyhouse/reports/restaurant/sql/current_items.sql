-- uses: export_lines
SELECT v[1] AS item_id, v[2] AS sku, v[3] AS item_name, v[4] AS item_cat,
       replace(v[6], ',', '.')::DECIMAL(10, 2) AS item_price
FROM export_lines
WHERE file_name = 'item.csv' AND is_current
