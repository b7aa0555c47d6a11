SELECT * FROM customer_violations UNION ALL SELECT * FROM product_violations
