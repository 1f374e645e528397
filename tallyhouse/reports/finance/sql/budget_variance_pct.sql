-- uses: budget_variance
SELECT * EXCLUDE (year_month), variance_amt::DOUBLE / nullif(budget_amt, 0)::DOUBLE + 0 AS variance_pct
FROM budget_variance
ORDER BY pnl_line NULLS FIRST
