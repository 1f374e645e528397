-- uses: current_assignments
SELECT * EXCLUDE (shift_id, staff_id, length_seconds) FROM current_assignments
