, g AS (
    SELECT customer_name, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales,
           CAST(sum(line_profit) AS DECIMAL(38, 2)) AS gross_profit
    FROM saved GROUP BY 1
),
r AS (SELECT *, rank() OVER (ORDER BY gross_profit DESC) AS profit_rank FROM g WHERE gross_profit IS NOT NULL),
k AS (SELECT * FROM r WHERE profit_rank <= 10)
SELECT customer_name, total_sales, gross_profit,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM k
