-- uses: revenue_postings
WITH points AS (
    SELECT entity_id, (12 * fiscal_year + fiscal_month)::HUGEINT AS x, (sum(signed_amount) * 100)::HUGEINT AS cents
    FROM revenue_postings
    WHERE entity_id IS NOT NULL AND signed_amount IS NOT NULL
    GROUP BY ALL
)
SELECT entity_id, count(*) AS months,
       (months * sum(x * cents) - sum(x) * sum(cents)) / nullif(months * sum(x * x) - sum(x) * sum(x), 0) / 100
           AS monthly_slope,
       (sum(cents) / 100 + monthly_slope * (months * (max(x) + 1) - sum(x))) / months AS next_revenue
FROM points
GROUP BY entity_id
