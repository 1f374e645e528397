-- uses: booked_postings
WITH postings AS (
    SELECT * FROM booked_postings WHERE scenario IN ('Actual', 'Forecast')
), comparable_months AS (
    SELECT fiscal_year, fiscal_month FROM postings GROUP BY ALL HAVING count(DISTINCT scenario) = 2
), cell_totals AS (
    SELECT fiscal_year, fiscal_month, account_id, entity_id, pnl_line,
           coalesce(sum(signed_amount) FILTER (scenario = 'Actual'), 0) AS actual,
           coalesce(sum(signed_amount) FILTER (scenario = 'Forecast'), 0) AS forecast
    FROM postings
    JOIN comparable_months USING (fiscal_year, fiscal_month)
    GROUP BY ALL
)
SELECT fiscal_year, pnl_line, count(*) AS cells, sum(actual) AS actual_amt, sum(forecast) AS forecast_amt,
       sum(abs(forecast - actual)) AS abs_error,
       abs_error::DOUBLE / nullif(sum(abs(actual)), 0)::DOUBLE AS error_ratio
FROM cell_totals
GROUP BY fiscal_year, pnl_line
