, m AS (SELECT CAST(sum(line_profit) AS DECIMAL(38, 2)) AS gp, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS ts FROM saved)
SELECT CASE WHEN gp IS NULL THEN NULL WHEN ts IS NULL OR ts = 0 THEN 0.0
            ELSE CAST(gp AS DOUBLE) / CAST(ts AS DOUBLE) END AS profit_margin
FROM m
