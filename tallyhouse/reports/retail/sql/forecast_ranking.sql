-- uses: forecast_ranking_by_year
SELECT * EXCLUDE (cost_date, rank_in_year) FROM forecast_ranking_by_year
