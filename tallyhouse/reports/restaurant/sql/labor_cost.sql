-- uses: current_assignments
SELECT staff_id, first_name, last_name, hourly_rate, count(*) AS shifts, sum(length_seconds) / 3600 AS hours,
       sum(length_seconds * hourly_rate)::DOUBLE / 3600 AS labor_cost
FROM current_assignments
GROUP BY ALL
