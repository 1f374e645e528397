-- One row per data line: its values v, whether it is valid, and whether it is the current line of its key.
-- uses: export_values
WITH lines AS (
    SELECT line_id, drop_id, file_name, list(value ORDER BY place) AS v, count(rule) = 0 AS is_valid,
           any_value(column_name) FILTER (place = 1) AS key_column,
           any_value(if(kind = 'bigint', try_cast(value AS BIGINT)::TEXT, value)) FILTER (place = 1) AS key
    FROM export_values
    GROUP BY ALL
)
SELECT *, is_valid AND line_id = max(line_id) OVER (PARTITION BY file_name, key, is_valid) AS is_current FROM lines
