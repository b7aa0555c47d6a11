, g AS (
    SELECT month_number, month, customer_segment, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales
    FROM saved GROUP BY 1, 2, 3
),
t AS (SELECT *, sum(total_sales) OVER (PARTITION BY month_number) AS month_total FROM g)
SELECT month_number, month, customer_segment, total_sales,
       CASE WHEN total_sales IS NULL THEN NULL WHEN month_total IS NULL OR month_total = 0 THEN 0.0
            ELSE CAST(total_sales AS DOUBLE) / CAST(month_total AS DOUBLE) END AS month_share
FROM t
