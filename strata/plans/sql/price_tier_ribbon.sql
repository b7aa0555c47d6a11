, g AS (
    SELECT month_number, month, price_tier, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales
    FROM saved GROUP BY 1, 2, 3
)
SELECT month_number, month, price_tier, total_sales,
       CAST(rank() OVER (PARTITION BY month_number ORDER BY total_sales DESC) AS INTEGER) AS tier_rank
FROM g WHERE total_sales IS NOT NULL
