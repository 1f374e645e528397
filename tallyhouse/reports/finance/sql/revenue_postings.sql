-- Actual postings on revenue accounts.
-- uses: booked_postings
SELECT * FROM booked_postings WHERE scenario = 'Actual' AND account_group = 'Revenue'
