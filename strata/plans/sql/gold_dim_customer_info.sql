SELECT * FROM customer_info
