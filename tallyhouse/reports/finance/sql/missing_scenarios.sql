SELECT unnest(['Actual', 'Budget', 'Forecast']) AS scenario
EXCEPT
SELECT scenario FROM finance_fact JOIN dim_date ON calendar_date = posting_date WHERE year_month = '2025-12'
