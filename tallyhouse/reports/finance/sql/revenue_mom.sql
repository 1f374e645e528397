-- uses: revenue_postings
SELECT year_month,
       sum(signed_amount) AS revenue_amt,
       lag(sum(signed_amount)) OVER (ORDER BY year_month) AS prev_revenue,
       (revenue_amt - prev_revenue)::DOUBLE / nullif(abs(prev_revenue), 0)::DOUBLE AS mom_change_pct
FROM revenue_postings
GROUP BY year_month
ORDER BY year_month
