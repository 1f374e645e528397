SELECT * EXCLUDE (posting_id, amount, loaded_at), posting_id, amount, loaded_at
FROM finance_fact
QUALIFY row_number() OVER (
    PARTITION BY posting_date, account_id, cost_center_id, entity_id, scenario
    ORDER BY loaded_at DESC, posting_id DESC
) = 1
