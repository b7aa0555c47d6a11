SELECT * FROM product_info
