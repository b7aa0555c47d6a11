, g AS (
    SELECT product_name, price_tier, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS ts,
           CAST(sum(line_profit) AS DECIMAL(38, 2)) AS gp, CAST(sum(qty) AS BIGINT) AS tq
    FROM saved GROUP BY 1, 2
),
m AS (
    SELECT product_name, price_tier,
           CASE WHEN ts IS NULL THEN NULL WHEN tq IS NULL OR tq = 0 THEN 0.0 ELSE CAST(ts AS DOUBLE) / CAST(tq AS DOUBLE) END AS avg_selling_price,
           CASE WHEN gp IS NULL THEN NULL WHEN ts IS NULL OR ts = 0 THEN 0.0 ELSE CAST(gp AS DOUBLE) / CAST(ts AS DOUBLE) END AS profit_margin,
           ts AS total_sales
    FROM g
)
SELECT * FROM m WHERE avg_selling_price IS NOT NULL OR profit_margin IS NOT NULL OR total_sales IS NOT NULL
