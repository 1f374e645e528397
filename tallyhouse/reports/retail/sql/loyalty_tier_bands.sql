-- The loyalty tiers, with the least and the most orders of each.
FROM (
    VALUES ('New', 1, 1), ('Regular', 2, 4), ('Loyal', 5, 9), ('Very Loyal', 10, 9223372036854775807)
) AS bands(customer_type, least_orders, most_orders)
