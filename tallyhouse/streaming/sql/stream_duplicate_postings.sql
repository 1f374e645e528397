SELECT * EXCLUDE (posting_id, amount, loaded_at), count(*) AS cnt, count(DISTINCT posting_id) AS postings,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM finance_fact
GROUP BY ALL
HAVING cnt > 1
