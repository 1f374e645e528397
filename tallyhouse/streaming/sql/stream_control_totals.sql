SELECT loaded_at::DATE AS load_date, scenario, count(*) AS postings, count(*) - count(amount) AS null_amounts,
       sum(amount) AS total_amount, min(posting_date) AS earliest_posting
FROM (SELECT DISTINCT * FROM finance_fact)
GROUP BY ALL
