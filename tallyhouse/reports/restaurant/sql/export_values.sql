-- One row per data line and declared column: the value, and the rule that it breaks, if any.
-- uses: export_columns
WITH split AS (
    SELECT line_id, drop_id, file_name,
           regexp_replace(line_text, '\r$', '') || ';' AS terminated,
           regexp_extract_all(terminated, '("(?:[^"]|"")*"|[^";]*);', 1) AS fields
    FROM restaurant_csv
    WHERE line_no <> 1
), cleaned AS (
    SELECT line_id, drop_id, file_name, place, column_name, kind,
           len(fields) = width AND array_to_string(fields, ';') || ';' = terminated AS well_formed,
           nullif(
               trim(if(fields[place] LIKE '"%', replace(fields[place][2:-2], '""', '"'), fields[place]), ' ' || chr(9)),
               ''
           ) AS value
    FROM split
    JOIN export_columns USING (file_name)
)
SELECT *,
       CASE
           WHEN NOT well_formed THEN 'malformed'
           WHEN value IS NULL THEN if(column_name = 'delivery_address2', NULL, 'not_null')
           WHEN length(value) > try_cast(kind AS INT) THEN 'max_length'
           WHEN NOT CASE kind
               WHEN 'int' THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INT) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
               WHEN 'decimal10' THEN regexp_full_match(value, '-?[0-9]{1,8}(,[0-9]{1,2})?')
               WHEN 'decimal5' THEN regexp_full_match(value, '-?[0-9]{1,3}(,[0-9]{1,2})?')
               WHEN 'flag' THEN value IN ('0', '1')
               WHEN 'time' THEN regexp_full_match(value, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               WHEN 'datetime' THEN regexp_full_match(value, '\d\d\.\d\d\.\d{4}( ([01][0-9]|2[0-3]):[0-5][0-9])?')
                   AND value[7:10] <> '0000' AND try_strptime(value[1:10], '%d.%m.%Y') IS NOT NULL
               ELSE true
           END THEN 'type'
       END AS rule
FROM cleaned
