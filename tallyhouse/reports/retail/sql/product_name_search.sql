WITH attempts AS (
    SELECT unnest(['Smoky%', '%soup', 'Cr_me %', '%20!%%', '%!_%']) AS name_pattern, product_id, item_name
    FROM products
)
SELECT * FROM attempts WHERE item_name LIKE name_pattern ESCAPE '!'
