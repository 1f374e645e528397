-- uses: booked_postings
SELECT year_month, pnl_line,
       coalesce(sum(signed_amount) FILTER (scenario = 'Actual'), 0) AS actual_amt,
       coalesce(sum(signed_amount) FILTER (scenario = 'Budget'), 0) AS budget_amt,
       actual_amt - budget_amt AS variance_amt,
       variance_amt::DOUBLE / nullif(budget_amt, 0)::DOUBLE + 0 AS variance_pct
FROM booked_postings
WHERE scenario IN ('Actual', 'Budget')
GROUP BY year_month, pnl_line
