-- Postings with a known date and account.
SELECT finance_fact.*, fiscal_year, fiscal_month, year_month, account_group, pnl_line,
       amount::DECIMAL(38, 2) * sign_multiplier AS signed_amount
FROM finance_fact
JOIN dim_account USING (account_id)
JOIN dim_date ON calendar_date = posting_date
