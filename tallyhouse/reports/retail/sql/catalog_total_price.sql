SELECT sum(product_price)::DECIMAL(38, 2) AS total_price FROM products
