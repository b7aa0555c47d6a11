, g AS (
    SELECT month_number, month, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS ts, CAST(sum(line_profit) AS DECIMAL(38, 2)) AS gp
    FROM saved GROUP BY 1, 2
),
m AS (
    SELECT month_number, month, ts AS total_sales,
           CASE WHEN gp IS NULL THEN NULL WHEN ts IS NULL OR ts = 0 THEN 0.0 ELSE CAST(gp AS DOUBLE) / CAST(ts AS DOUBLE) END AS profit_margin
    FROM g
)
SELECT * FROM m
