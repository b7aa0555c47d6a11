SELECT CAST(sum(qty * unit_price) AS DECIMAL(38, 2)) AS total_sales,
       CAST(sum((unit_price - cost) * qty) AS DECIMAL(38, 2)) AS gross_profit
FROM sales
