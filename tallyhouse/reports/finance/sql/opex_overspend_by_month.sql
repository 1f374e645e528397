-- uses: opex_postings
WITH centers AS (
    SELECT year_month, cost_center_name,
           coalesce(sum(amount) FILTER (scenario = 'Actual'), 0)
           - coalesce(sum(amount) FILTER (scenario = 'Budget'), 0) AS variance_opex
    FROM opex_postings
    GROUP BY ALL
), listed AS (
    SELECT year_month,
           row_number() OVER (
               PARTITION BY year_month ORDER BY variance_opex DESC, cost_center_name NULLS FIRST
           )::INT AS place,
           cost_center_name, variance_opex
    FROM centers
    QUALIFY place <= 10
)
SELECT *, count(*) OVER (PARTITION BY cost_center_name ORDER BY year_month) AS times_listed
FROM listed
