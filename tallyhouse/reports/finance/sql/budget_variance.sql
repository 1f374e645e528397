-- uses: booked_postings
SELECT year_month, pnl_line,
       sum(if(scenario = 'Actual', signed_amount, 0)) AS actual_amt,
       sum(if(scenario = 'Budget', signed_amount, 0)) AS budget_amt,
       actual_amt - budget_amt AS variance_amt
FROM booked_postings
WHERE scenario IN ('Actual', 'Budget') AND year_month = '2025-12'
GROUP BY year_month, pnl_line
ORDER BY pnl_line NULLS FIRST
