SELECT * EXCLUDE (posting_id, amount, loaded_at), count(*) AS cnt
FROM finance_fact
GROUP BY ALL
HAVING cnt > 1
ORDER BY cnt DESC
