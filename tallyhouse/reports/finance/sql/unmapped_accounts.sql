SELECT account_id FROM finance_fact
EXCEPT
SELECT account_id FROM dim_account
ORDER BY account_id NULLS FIRST
