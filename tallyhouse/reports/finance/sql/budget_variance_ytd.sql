-- uses: booked_postings
WITH months AS (
    SELECT entity_id, pnl_line, fiscal_year, fiscal_month,
           coalesce(sum(signed_amount) FILTER (scenario = 'Actual'), 0) AS actual_amt,
           coalesce(sum(signed_amount) FILTER (scenario = 'Budget'), 0) AS budget_amt
    FROM booked_postings
    WHERE scenario IN ('Actual', 'Budget')
    GROUP BY ALL
)
SELECT *,
       sum(actual_amt) OVER so_far AS actual_ytd,
       sum(budget_amt) OVER so_far AS budget_ytd,
       actual_ytd - budget_ytd AS variance_ytd,
       variance_ytd::DOUBLE / nullif(budget_ytd, 0)::DOUBLE + 0 AS variance_ytd_pct
FROM months
WINDOW so_far AS (PARTITION BY entity_id, pnl_line, fiscal_year ORDER BY fiscal_month)
