-- uses: customer_order_counts, product_units_sold, products_ever_ordered
-- uses: frequent_customers_in_year, high_value_customers, popular_products
-- uses: frequent_customers, key_customers, org_levels
-- uses: org_paths
SELECT 'customer_order_counts' AS report_name, count(*) AS row_count FROM customer_order_counts
UNION ALL SELECT 'product_units_sold', count(*) FROM product_units_sold
UNION ALL SELECT 'products_ever_ordered', count(*) FROM products_ever_ordered
UNION ALL SELECT 'frequent_customers_in_year', count(*) FROM frequent_customers_in_year
UNION ALL SELECT 'high_value_customers', count(*) FROM high_value_customers
UNION ALL SELECT 'popular_products', count(*) FROM popular_products
UNION ALL SELECT 'frequent_customers', count(*) FROM frequent_customers
UNION ALL SELECT 'key_customers', count(*) FROM key_customers
UNION ALL SELECT 'org_levels', count(*) FROM org_levels
UNION ALL SELECT 'org_paths', count(*) FROM org_paths
