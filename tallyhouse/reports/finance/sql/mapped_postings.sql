-- Postings that all four dimensions know.
-- uses: booked_postings
SELECT *,
       (SELECT unit_name FROM dim_org_unit WHERE unit_id = entity_id) AS entity_name,
       (SELECT unit_name FROM dim_org_unit WHERE unit_id = cost_center_id) AS cost_center_name,
       (SELECT account_name FROM dim_account WHERE account_id = booked_postings.account_id) AS account_name,
       (SELECT sign_multiplier FROM dim_account WHERE account_id = booked_postings.account_id) AS sign_multiplier
FROM booked_postings
WHERE cost_center_id IN (SELECT unit_id FROM dim_org_unit WHERE unit_type = 'cost_center')
  AND entity_id IN (SELECT unit_id FROM dim_org_unit WHERE unit_type = 'entity')
