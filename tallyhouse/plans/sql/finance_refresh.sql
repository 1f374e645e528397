-- uses: control_totals, pnl_by_line, budget_variance, budget_variance_pct, top_opex_overspend, revenue_mom
-- uses: finance_mart, missing_scenarios, duplicate_postings, unmapped_accounts
SELECT 'control_totals' AS output_name, count(*) AS row_count, sum(total_amount) AS control_sum, false AS failed
FROM control_totals
UNION ALL SELECT 'pnl_by_line', count(*), sum(pnl_amount), false FROM pnl_by_line
UNION ALL SELECT 'budget_variance', count(*), sum(variance_amt), false FROM budget_variance
UNION ALL SELECT 'budget_variance_pct', count(*), sum(variance_amt), false FROM budget_variance_pct
UNION ALL SELECT 'top_opex_overspend', count(*), sum(variance_opex), false FROM top_opex_overspend
UNION ALL SELECT 'revenue_mom', count(*), sum(revenue_amt), false FROM revenue_mom
UNION ALL SELECT 'finance_mart', count(*), sum(amount_pnl), false FROM finance_mart
UNION ALL SELECT 'missing_scenarios', count(*), NULL, count(*) > 0 FROM missing_scenarios
UNION ALL SELECT 'duplicate_postings', count(*), NULL, count(*) > 0 FROM duplicate_postings
UNION ALL SELECT 'unmapped_accounts', count(*), NULL, count(*) > 0 FROM unmapped_accounts
