-- The declared columns of the exports. A number is the greatest length of a text.
WITH declared(file_name, columns) AS (
    VALUES
        ('orders.csv', ['row_id bigint', 'order_id 10', 'created_at datetime', 'item_id 10', 'quantity int',
                        'cust_id bigint', 'delivery flag', 'add_id bigint']),
        ('customers.csv', ['cust_id bigint', 'cust_firstname 50', 'cust_lastname 50']),
        ('address.csv', ['add_id bigint', 'delivery_address1 200', 'delivery_address2 200', 'delivery_city 50',
                         'delivery_zipcode 20']),
        ('item.csv', ['item_id 10', 'sku 20', 'item_name 100', 'item_cat 100', 'item_size 10', 'item_price decimal10']),
        ('ingredient.csv', ['ing_id 10', 'ing_name 200', 'ing_weight int', 'ing_meas 20', 'ing_price decimal5']),
        ('recipe.csv', ['row_id bigint', 'recipe_id 20', 'ing_id 10', 'quantity int']),
        ('inventory.csv', ['inv_id bigint', 'item_id 10', 'quantity int']),
        ('staff.csv', ['staff_id 20', 'first_name 50', 'last_name 50', 'position 100', 'hourly_rate decimal5']),
        ('shift.csv', ['shift_id 20', 'day_of_week 10', 'start_time time', 'end_time time']),
        ('rota.csv', ['row_id bigint', 'rota_id 20', 'date datetime', 'shift_id 20', 'staff_id 20'])
)
SELECT file_name, len(columns) AS width, generate_subscripts(columns, 1) AS place,
       split_part(unnest(columns), ' ', 1) AS column_name, split_part(unnest(columns), ' ', 2) AS kind
FROM declared
