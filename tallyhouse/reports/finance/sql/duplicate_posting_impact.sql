WITH surplus AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY posting_date, account_id, cost_center_id, entity_id, scenario
               ORDER BY loaded_at DESC, posting_id DESC
           ) AS place
    FROM finance_fact
    QUALIFY place > 1
)
SELECT year_month, scenario, count(*) FILTER (place = 2) AS repeated_keys, count(*) AS surplus_rows,
       coalesce(sum(amount), 0) AS surplus_amount
FROM surplus
LEFT JOIN dim_date ON calendar_date = posting_date
GROUP BY ALL
