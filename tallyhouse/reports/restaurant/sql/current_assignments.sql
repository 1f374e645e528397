-- The current rota rows with their person and shift.
-- uses: export_lines
WITH rota_rows AS (
    SELECT v[1]::BIGINT AS row_id, strptime(v[3], ['%d.%m.%Y %H:%M', '%d.%m.%Y']) AS work_date,
           v[4] AS shift_id, v[5] AS staff_id
    FROM export_lines
    WHERE file_name = 'rota.csv' AND is_current
), people AS (
    SELECT v[1] AS staff_id, v[2] AS first_name, v[3] AS last_name,
           replace(v[5], ',', '.')::DECIMAL(5, 2) AS hourly_rate
    FROM export_lines
    WHERE file_name = 'staff.csv' AND is_current
), shift_times AS (
    SELECT v[1] AS shift_id, v[3] AS start_time, v[4] AS end_time,
           try(epoch(v[4]::TIME) - epoch(v[3]::TIME))::BIGINT + if(v[4] < v[3], 86400, 0) AS length_seconds
    FROM export_lines
    WHERE file_name = 'shift.csv' AND is_current
)
FROM rota_rows LEFT JOIN people USING (staff_id) LEFT JOIN shift_times USING (shift_id)
