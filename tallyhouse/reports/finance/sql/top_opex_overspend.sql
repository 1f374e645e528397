-- uses: opex_postings
SELECT cost_center_name,
       sum(if(scenario = 'Actual', amount, 0)) AS actual_opex,
       sum(if(scenario = 'Budget', amount, 0)) AS budget_opex,
       actual_opex - budget_opex AS variance_opex
FROM opex_postings
WHERE year_month = '2025-12'
GROUP BY cost_center_name
ORDER BY variance_opex DESC NULLS LAST, cost_center_name NULLS FIRST
LIMIT 10
