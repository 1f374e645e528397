-- uses: mapped_postings
SELECT year_month, scenario, count(*) AS rows_cnt,
       count(*) FILTER (loaded_at >= TIMESTAMP '2025-12-01') AS second_load_rows, sum(signed_amount) AS amount_pnl
FROM mapped_postings
GROUP BY ALL
