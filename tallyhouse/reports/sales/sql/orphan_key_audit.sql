WITH links(source_column, value, known) AS (
    SELECT 'shop_orders.customer_id', customer_id::TEXT, customer_id IN (SELECT customer_id FROM shop_customers)
    FROM shop_orders
    UNION ALL
    SELECT 'order_lines.customer_id', customer_id::TEXT, customer_id IN (SELECT customer_id FROM shop_customers)
    FROM order_lines
    UNION ALL
    SELECT 'order_lines.order_id', order_id::TEXT, order_id IN (SELECT order_id FROM shop_orders) FROM order_lines
    UNION ALL
    SELECT 'order_lines.product_id', product_id::TEXT, product_id IN (SELECT product_id FROM products)
    FROM order_lines
    UNION ALL
    SELECT 'recipe.ing_id', ing_id, ing_id IN (SELECT ing_id FROM ingredient) FROM recipe
    UNION ALL
    SELECT 'recipe.recipe_id', recipe_id, recipe_id IN (SELECT sku FROM products) FROM recipe
    UNION ALL
    SELECT 'products.sku', sku, sku IN (SELECT recipe_id FROM recipe) FROM products
    UNION ALL
    SELECT 'employees.manager_id', manager_id::TEXT, manager_id IN (SELECT employee_id FROM employees) FROM employees
), checked AS (
    SELECT unnest([
        'shop_orders.customer_id', 'order_lines.customer_id', 'order_lines.order_id', 'order_lines.product_id',
        'recipe.ing_id', 'recipe.recipe_id', 'products.sku', 'employees.manager_id'
    ]) AS source_column
)
SELECT checked.source_column,
       count(links.source_column) AS total_rows,
       total_rows - count(value) AS null_rows,
       count(value) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT value) FILTER (known IS NOT TRUE) AS orphan_keys
FROM checked
LEFT JOIN links ON links.source_column = checked.source_column
GROUP BY checked.source_column
