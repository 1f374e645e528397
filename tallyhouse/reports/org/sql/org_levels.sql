-- uses: management_chains
SELECT employees.*, (len(chain) - 1)::INT AS org_level
FROM employees
JOIN management_chains USING (employee_id)
WHERE next_id IS NULL
ORDER BY org_level, manager_id
