WITH counts(table_name, surplus, all_rows, names, filled) AS (
    SELECT 'finance_fact', count(DISTINCT finance_fact) FILTER (posting_id IS NOT NULL) - count(DISTINCT posting_id),
           count(*), ['posting_id', 'loaded_at'], [count(posting_id), count(loaded_at)]
    FROM finance_fact
    UNION ALL
    SELECT 'dim_date', count(calendar_date) - count(DISTINCT calendar_date),
           count(*), ['calendar_date', 'fiscal_year', 'fiscal_month', 'year_month'],
           [count(calendar_date), count(fiscal_year), count(fiscal_month), count(year_month)]
    FROM dim_date
    UNION ALL
    SELECT 'dim_account', count(account_id) - count(DISTINCT account_id),
           count(*), ['account_id'], [count(account_id)]
    FROM dim_account
    UNION ALL
    SELECT 'dim_org_unit', count(unit_id) - count(DISTINCT unit_id),
           count(*), ['unit_id', 'unit_type'], [count(unit_id), count(unit_type)]
    FROM dim_org_unit
    UNION ALL
    SELECT 'shop_orders', count(DISTINCT shop_orders) FILTER (order_id IS NOT NULL) - count(DISTINCT order_id),
           count(*), ['order_id'], [count(order_id)]
    FROM shop_orders
    UNION ALL
    SELECT 'order_lines', count(row_id) - count(DISTINCT row_id),
           count(*), ['row_id'], [count(row_id)]
    FROM order_lines
    UNION ALL
    SELECT 'shop_customers', count(customer_id) - count(DISTINCT customer_id),
           count(*), ['customer_id'], [count(customer_id)]
    FROM shop_customers
    UNION ALL
    SELECT 'products', count(product_id) - count(DISTINCT product_id),
           count(*), ['product_id'], [count(product_id)]
    FROM products
    UNION ALL
    SELECT 'recipe', count(row_id) - count(DISTINCT row_id),
           count(*), ['row_id', 'recipe_id', 'ing_id', 'quantity'],
           [count(row_id), count(recipe_id), count(ing_id), count(quantity)]
    FROM recipe
    UNION ALL
    SELECT 'ingredient', count(ing_id) - count(DISTINCT ing_id),
           count(*), ['ing_id', 'ing_name', 'ing_weight', 'ing_meas', 'ing_price'],
           [count(ing_id), count(ing_name), count(ing_weight), count(ing_meas), count(ing_price)]
    FROM ingredient
    UNION ALL
    SELECT 'ingredient_deliveries', count(delivery_id) - count(DISTINCT delivery_id),
           count(*), ['delivery_id'], [count(delivery_id)]
    FROM ingredient_deliveries
    UNION ALL
    SELECT 'supplier_lead_times', count(row_id) - count(DISTINCT row_id),
           count(*), ['row_id'], [count(row_id)]
    FROM supplier_lead_times
    UNION ALL
    SELECT 'employees', count(employee_id) - count(DISTINCT employee_id),
           count(*), ['employee_id'], [count(employee_id)]
    FROM employees
    UNION ALL
    SELECT 'restaurant_csv', count(line_id) - count(DISTINCT line_id),
           count(*), ['line_id', 'drop_id', 'file_name', 'line_no', 'line_text'],
           [count(line_id), count(drop_id), count(file_name), count(line_no), count(line_text)]
    FROM restaurant_csv
)
SELECT table_name, names[1] AS column_name, 'duplicate_key' AS rule, surplus AS violations FROM counts
UNION ALL
SELECT table_name, unnest(names), 'not_null', all_rows - unnest(filled) FROM counts
