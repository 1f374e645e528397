-- uses: current_orders, current_items, current_assignments
WITH spans AS (
    SELECT work_date::DATE + start_time::TIME AS begins, begins + to_seconds(length_seconds) AS ends
    FROM current_assignments
    WHERE length_seconds > 0
), clock_hours AS (
    SELECT *, unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS moment FROM spans
), activity AS (
    SELECT created_at AS moment, 1 AS line, quantity * item_price::DECIMAL(38, 2) AS takings
    FROM current_orders
    LEFT JOIN current_items USING (item_id)
    UNION ALL BY NAME
    SELECT moment, epoch(least(ends, moment + INTERVAL 1 HOUR) - greatest(begins, moment)) AS on_duty FROM clock_hours
)
SELECT isodow(moment)::INT AS weekday, hour(moment)::INT AS hour, count(line) AS line_count,
       coalesce(sum(takings), 0) AS revenue, coalesce(sum(on_duty), 0) / 3600 AS staff_hours,
       revenue::DOUBLE / nullif(staff_hours, 0) AS revenue_per_staff_hour
FROM activity
GROUP BY 1, 2
