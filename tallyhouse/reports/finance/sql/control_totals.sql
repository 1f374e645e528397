SELECT scenario, count(*) AS rows_cnt, sum(amount)::DECIMAL(38, 2) AS total_amount
FROM finance_fact
WHERE posting_date >= DATE '2025-01-01'
GROUP BY ALL
ORDER BY scenario NULLS FIRST
