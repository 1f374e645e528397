WITH present AS (
    SELECT DISTINCT year_month, entity_id, scenario FROM finance_fact JOIN dim_date ON calendar_date = posting_date
), entity_months AS (
    SELECT unnest((SELECT list(DISTINCT year_month) FROM present)) AS year_month,
           unit_id AS entity_id, unit_name AS entity_name
    FROM dim_org_unit
    WHERE unit_type = 'entity'
), expected AS (
    SELECT *, unnest(['Actual', 'Budget', 'Forecast']) AS scenario FROM entity_months
)
SELECT * FROM expected ANTI JOIN present USING (year_month, entity_id, scenario)
