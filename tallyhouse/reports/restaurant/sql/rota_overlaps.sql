-- uses: current_assignments
WITH spans AS (
    SELECT staff_id, row_id, epoch(work_date::DATE + start_time::TIME)::BIGINT AS starts, starts + length_seconds AS ends
    FROM current_assignments
    WHERE length_seconds > 0
)
SELECT a.staff_id, a.row_id AS first_row_id, b.row_id AS second_row_id,
       least(a.ends, b.ends) - greatest(a.starts, b.starts) AS overlap_seconds
FROM spans AS a
JOIN spans AS b ON a.staff_id = b.staff_id AND a.row_id < b.row_id AND a.starts < b.ends AND b.starts < a.ends
