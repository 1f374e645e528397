-- Each employee's chain of managers, starting with the employee and stopping before any repeat.
-- next_id is the manager of the last member: null at a root, else unknown or already on the chain.
WITH RECURSIVE walks(employee_id, chain, names, next_id) AS (
    SELECT employee_id, [employee_id], first_name, manager_id FROM employees
    UNION ALL
    SELECT walks.employee_id, list_append(chain, next_id), first_name || ' > ' || names, manager_id
    FROM walks
    JOIN employees ON employees.employee_id = next_id
    WHERE NOT list_contains(chain, next_id)
)
SELECT * FROM walks QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY employee_id)
