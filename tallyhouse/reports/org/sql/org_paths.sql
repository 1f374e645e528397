-- uses: management_chains
SELECT employee_id, first_name, manager_id, (len(chain) - 1)::INT AS org_level, names AS reporting_path
FROM employees
JOIN management_chains USING (employee_id)
WHERE next_id IS NULL
ORDER BY org_level, reporting_path NULLS FIRST
