-- uses: revenue_postings
WITH months AS (
    SELECT entity_id, year_month,
           sum(signed_amount) AS revenue_amt,
           lag(sum(signed_amount)) OVER (PARTITION BY entity_id ORDER BY year_month) AS prev_revenue,
           (revenue_amt - prev_revenue)::DOUBLE / nullif(abs(prev_revenue), 0)::DOUBLE AS mom_change_pct,
           first(posting_id ORDER BY abs(signed_amount) DESC, posting_id) AS largest_posting_id,
           first(signed_amount ORDER BY abs(signed_amount) DESC, posting_id) AS largest_amount
    FROM revenue_postings
    WHERE signed_amount IS NOT NULL
    GROUP BY entity_id, year_month
)
SELECT * FROM months WHERE prev_revenue <> 0 AND 4 * abs(revenue_amt - prev_revenue) > abs(prev_revenue)
