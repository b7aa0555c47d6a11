SELECT CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales FROM saved
