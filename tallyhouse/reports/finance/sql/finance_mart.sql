-- uses: mapped_postings
SELECT posting_date, fiscal_year AS year, fiscal_month AS month, year_month, entity_name, cost_center_name,
       account_name, account_group, pnl_line, sign_multiplier, scenario, amount, signed_amount AS amount_pnl
FROM mapped_postings
