, t AS (
    SELECT CAST(sum(qty * unit_price) AS DECIMAL(38, 2)) AS ts, CAST(sum((unit_price - cost) * qty) AS DECIMAL(38, 2)) AS gp FROM sales
)
SELECT 'total_sales_positive' AS check_name, CAST(ts AS DOUBLE) AS value, coalesce(ts > 0, false) AS passed FROM t
UNION ALL
SELECT 'profit_within_sales', CAST(gp AS DOUBLE), coalesce(gp >= 0 AND gp <= ts, false) FROM t
UNION ALL
SELECT 'margin_in_range',
       CASE WHEN ts IS NULL OR ts = 0 THEN NULL ELSE CAST(gp AS DOUBLE) / CAST(ts AS DOUBLE) END,
       coalesce(CASE WHEN ts IS NULL OR ts = 0 THEN false
                     ELSE CAST(gp AS DOUBLE) / CAST(ts AS DOUBLE) BETWEEN 0.05 AND 0.60 END, false)
FROM t
