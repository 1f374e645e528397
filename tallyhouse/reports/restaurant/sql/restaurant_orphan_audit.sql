-- uses: export_lines
WITH links(source_column, target_column) AS (
    VALUES ('orders.item_id', 'item.item_id'), ('orders.cust_id', 'customers.cust_id'),
           ('orders.add_id', 'address.add_id'), ('item.sku', 'recipe.recipe_id'), ('recipe.recipe_id', 'item.sku'),
           ('recipe.ing_id', 'ingredient.ing_id'), ('inventory.item_id', 'ingredient.ing_id'),
           ('rota.shift_id', 'shift.shift_id'), ('rota.staff_id', 'staff.staff_id')
), cells AS (
    SELECT replace(file_name, 'csv', column_name) AS qualified_column,
           if(kind = 'bigint', try_cast(value AS BIGINT)::TEXT, value) AS content
    FROM export_values
    WHERE line_id IN (SELECT line_id FROM export_lines WHERE is_current)
), matched AS (
    SELECT source_column, content,
           NOT EXISTS (FROM cells WHERE qualified_column = target_column AND content = used.content) AS is_orphan
    FROM links
    LEFT JOIN cells AS used ON qualified_column = source_column
)
SELECT source_column, count(content) AS total_rows, count(content) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT content) FILTER (is_orphan) AS orphan_keys
FROM matched
GROUP BY ALL
