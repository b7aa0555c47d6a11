SELECT * EXCLUDE (line_sales, line_profit) FROM sales
