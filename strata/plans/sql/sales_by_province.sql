, g AS (SELECT province, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales FROM saved GROUP BY province)
SELECT province, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM g WHERE total_sales IS NOT NULL
