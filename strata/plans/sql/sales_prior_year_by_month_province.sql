, cal AS (SELECT date, strftime(date, '%Y-%m') AS period FROM calendar),
feb_end AS (
    SELECT period, year(date) AS y FROM cal WHERE month(date) = 2 AND day(date) IN (27, 28)
    GROUP BY 1, 2 HAVING count(DISTINCT day(date)) = 2
),
bridge AS (
    SELECT DISTINCT period, CAST(date - INTERVAL 12 MONTH AS DATE) AS d FROM cal
    UNION
    SELECT period, make_date(CAST(y - 1 AS BIGINT), 2, 29) FROM feb_end
    WHERE ((y - 1) % 4 = 0 AND (y - 1) % 100 <> 0) OR (y - 1) % 400 = 0
),
cur AS (
    SELECT cal.period , province, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales
    FROM sales JOIN cal ON sales.order_date = cal.date GROUP BY ALL
),
pri AS (
    SELECT bridge.period , province, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS prior_year_sales
    FROM sales JOIN bridge ON sales.order_date = bridge.d GROUP BY ALL
),
j AS (
    SELECT coalesce(c.period, p.period) AS year_month, CASE WHEN c.period IS NOT NULL THEN c.province ELSE p.province END AS province, c.total_sales, p.prior_year_sales
    FROM cur c FULL OUTER JOIN pri p ON c.period = p.period AND c.province IS NOT DISTINCT FROM p.province
)
SELECT *, CASE WHEN prior_year_sales IS NULL OR prior_year_sales = 0 THEN 0.0
               ELSE (coalesce(CAST(total_sales AS DOUBLE), 0.0) - CAST(prior_year_sales AS DOUBLE)) / CAST(prior_year_sales AS DOUBLE) END AS yoy_growth
FROM j WHERE total_sales IS NOT NULL OR prior_year_sales IS NOT NULL
