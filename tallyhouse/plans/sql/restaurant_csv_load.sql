-- uses: export_lines
WITH controls AS (
    SELECT file_name,
           max(place) FILTER (column_name IN ('quantity', 'item_price', 'ing_price', 'hourly_rate')) AS control_place
    FROM export_columns
    GROUP BY ALL
)
SELECT file_name, count(line_id) AS data_lines, count(*) FILTER (NOT is_valid) AS rejected_lines,
       count(*) FILTER (is_valid AND NOT is_current) AS superseded_lines, count(*) FILTER (is_current) AS loaded_rows,
       sum(if(is_current, replace(v[control_place], ',', '.'), NULL)::DECIMAL(38, 2)) AS control_sum
FROM controls
LEFT JOIN export_lines USING (file_name)
GROUP BY ALL
