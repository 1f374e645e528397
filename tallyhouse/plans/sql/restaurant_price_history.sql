-- uses: export_lines
WITH starts AS (
    SELECT file_name, key AS record_id, replace(v[-1], ',', '.')::DECIMAL(10, 2) AS price, drop_id, line_id
    FROM export_lines
    WHERE is_valid AND file_name IN ('item.csv', 'ingredient.csv', 'staff.csv')
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY file_name, key ORDER BY line_id)
)
SELECT file_name, record_id, (row_number() OVER history)::INT AS version_no, price, drop_id AS from_drop_id,
       line_id AS from_line_id, lead(line_id) OVER history AS to_line_id
FROM starts
WINDOW history AS (PARTITION BY file_name, record_id ORDER BY line_id)
