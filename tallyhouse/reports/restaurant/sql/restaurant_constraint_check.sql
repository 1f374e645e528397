-- uses: export_lines
WITH findings AS (
    SELECT DISTINCT line_id, file_name, if(well_formed, column_name, '*') AS column_name, rule
    FROM export_values
    WHERE rule IS NOT NULL
    UNION ALL
    SELECT line_id, file_name, key_column, 'duplicate_key'
    FROM export_lines
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY drop_id, file_name, key ORDER BY line_id) > 1
)
SELECT file_name, column_name, rule, count(*) AS violations FROM findings GROUP BY ALL
