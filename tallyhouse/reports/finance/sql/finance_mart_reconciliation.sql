SELECT year_month, scenario,
       CASE
           WHEN calendar_date IS NULL THEN 'no_date'
           WHEN NOT EXISTS (FROM dim_account WHERE account_id = finance_fact.account_id) THEN 'no_account'
           WHEN NOT EXISTS (FROM dim_org_unit WHERE unit_id = cost_center_id AND unit_type = 'cost_center')
               THEN 'no_cost_center'
           WHEN NOT EXISTS (FROM dim_org_unit WHERE unit_id = entity_id AND unit_type = 'entity') THEN 'no_entity'
           ELSE 'in_mart'
       END AS status,
       count(*) AS rows_cnt, sum(amount) AS total_amount
FROM finance_fact
LEFT JOIN dim_date ON calendar_date = posting_date
GROUP BY 1, 2, 3
