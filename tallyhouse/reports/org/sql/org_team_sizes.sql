-- uses: org_levels, org_reporting_pairs
SELECT org_levels.employee_id, count(*) FILTER (distance = 1) AS direct_reports, count(distance) AS team_size,
       coalesce(max(distance), 0) AS levels_below
FROM org_levels
LEFT JOIN org_reporting_pairs ON superior_id = org_levels.employee_id
GROUP BY ALL
