-- uses: export_lines
SELECT drop_id, file_name, count(*) FILTER (is_valid) AS valid_lines, count(*) FILTER (NOT is_valid) AS rejected_lines
FROM export_lines
GROUP BY ALL
