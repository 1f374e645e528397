-- uses: management_chains
SELECT employee_id,
       CASE
           WHEN NOT list_contains(chain, next_id) THEN 'unknown_manager'
           WHEN next_id = employee_id THEN 'in_cycle'
           ELSE 'below_cycle'
       END AS cause,
       if(list_contains(chain, next_id), list_min(chain[list_position(chain, next_id):]), chain[-1])
           AS break_employee_id
FROM management_chains
WHERE next_id IS NOT NULL
