SELECT posting_id AS cost_forecast_id, amount AS cost_forecast,
       date_trunc('year', posting_date)::DATE AS cost_date,
       row_number() OVER (ORDER BY amount DESC NULLS LAST, posting_id) AS row_number_ranking,
       rank() OVER largest_first AS rank_ranking,
       dense_rank() OVER largest_first AS dense_rank_ranking,
       rank() OVER (PARTITION BY year(posting_date) ORDER BY amount DESC NULLS LAST) AS rank_in_year
FROM finance_fact
WHERE scenario = 'Forecast'
WINDOW largest_first AS (ORDER BY amount DESC NULLS LAST)
