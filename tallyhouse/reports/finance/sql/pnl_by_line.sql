-- uses: booked_postings
SELECT year_month, pnl_line, sum(signed_amount) AS pnl_amount
FROM booked_postings
WHERE scenario = 'Actual' AND year_month = '2025-12'
GROUP BY ALL
ORDER BY pnl_line NULLS FIRST
