SELECT * EXCLUDE (line_sales, line_profit), CAST(year(order_date) AS INTEGER) AS order_year FROM sales
