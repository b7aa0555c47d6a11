SELECT CAST(year(birthdate) AS INTEGER) AS birth_year,
       CASE WHEN birthdate IS NOT NULL THEN 'Qtr ' || quarter(birthdate) END AS birth_quarter,
       CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales, CAST(sum(qty) AS BIGINT) AS total_qty
FROM sales GROUP BY 1, 2 HAVING sum(line_sales) IS NOT NULL
