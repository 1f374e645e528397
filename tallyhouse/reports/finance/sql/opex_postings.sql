-- Actual and budgeted operating costs of known cost centers.
-- uses: booked_postings
SELECT year_month, unit_name AS cost_center_name, scenario, amount
FROM booked_postings
JOIN dim_org_unit ON unit_id = cost_center_id AND unit_type = 'cost_center'
WHERE scenario IN ('Actual', 'Budget') AND account_group = 'OPEX'
