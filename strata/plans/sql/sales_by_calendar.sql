, dated AS (SELECT order_date, line_sales FROM sales WHERE order_date IS NOT NULL),
levels AS (
    SELECT 'Year' AS level, strftime(order_date, '%Y') AS period, line_sales FROM dated
    UNION ALL SELECT 'Quarter', 'Q' || quarter(order_date), line_sales FROM dated
    UNION ALL SELECT 'Month', strftime(order_date, '%b'), line_sales FROM dated
    UNION ALL SELECT 'YearMonth', strftime(order_date, '%Y-%m'), line_sales FROM dated
    UNION ALL SELECT 'Day', strftime(order_date, '%Y-%m-%d'), line_sales FROM dated
)
SELECT level, period, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales
FROM levels GROUP BY 1, 2 HAVING sum(line_sales) IS NOT NULL
