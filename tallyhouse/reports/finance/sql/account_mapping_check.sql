WITH problems AS (
    SELECT *, 'unknown_group' AS problem FROM dim_account
    WHERE coalesce(account_group, '') NOT IN ('Revenue', 'COGS', 'OPEX', 'Other')
    UNION ALL
    SELECT *, 'no_line' FROM dim_account WHERE coalesce(pnl_line, '') = ''
    UNION ALL
    SELECT *, 'padded_line' FROM dim_account WHERE regexp_matches(pnl_line, '^[ \t]|[ \t]$')
    UNION ALL
    SELECT *, 'no_sign' FROM dim_account WHERE sign_multiplier IS NULL
    UNION ALL
    SELECT *, 'wrong_sign' FROM dim_account
    WHERE abs(sign_multiplier) <> 1
       OR (account_group = 'Revenue' AND sign_multiplier < 0)
       OR (account_group IN ('COGS', 'OPEX') AND sign_multiplier > 0)
)
SELECT account_id, account_name, problem, count(posting_id) AS rows_cnt, sum(amount) AS total_amount
FROM problems
LEFT JOIN finance_fact USING (account_id)
GROUP BY ALL
