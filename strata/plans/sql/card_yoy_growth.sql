, cur_days AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2021-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
feb_end AS (
    SELECT year(date) AS y FROM cur_days WHERE month(date) = 2 AND day(date) IN (27, 28)
    GROUP BY 1 HAVING count(DISTINCT day(date)) = 2
),
prior_days AS (
    SELECT DISTINCT CAST(date - INTERVAL 12 MONTH AS DATE) AS d FROM cur_days
    UNION
    SELECT make_date(CAST(y - 1 AS BIGINT), 2, 29) FROM feb_end
    WHERE ((y - 1) % 4 = 0 AND (y - 1) % 100 <> 0) OR (y - 1) % 400 = 0
),
cur AS (SELECT CAST(sum(line_sales) AS DECIMAL(38, 2)) AS ts FROM sales WHERE order_date IN (SELECT date FROM cur_days)),
pri AS (SELECT CAST(sum(line_sales) AS DECIMAL(38, 2)) AS py FROM sales WHERE order_date IN (SELECT d FROM prior_days))
SELECT ts AS total_sales, py AS prior_year_sales,
       CASE WHEN py IS NULL OR py = 0 THEN 0.0
            ELSE (coalesce(CAST(ts AS DOUBLE), 0.0) - CAST(py AS DOUBLE)) / CAST(py AS DOUBLE) END AS yoy_growth
FROM cur, pri
