-- uses: customer_lines
SELECT *,
       rank() OVER richest_first AS value_rank,
       sum(total_value) OVER richest_first AS cumulative_value,
       cumulative_value::DOUBLE / nullif(sum(total_value) OVER (), 0)::DOUBLE + 0 AS cumulative_share
FROM (SELECT customer_id, sum(line_value) AS total_value FROM customer_lines WHERE line_value IS NOT NULL GROUP BY ALL)
WINDOW richest_first AS (ORDER BY total_value DESC)
