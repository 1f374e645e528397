-- uses: management_chains
SELECT employee_id, unnest(chain[2:]) AS superior_id, unnest(range(1, len(chain)))::INT AS distance
FROM management_chains
WHERE next_id IS NULL
