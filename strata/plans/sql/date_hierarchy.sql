, bounds AS (
    SELECT 'order_date' AS source, make_date(year(min(order_date)), 1, 1) AS lo, make_date(year(max(order_date)), 12, 31) AS hi FROM sales
    UNION ALL
    SELECT 'birthdate', make_date(year(min(birthdate)), 1, 1), make_date(year(max(birthdate)), 12, 31) FROM sales
),
days AS (
    SELECT source, CAST(d AS DATE) AS date
    FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
    WHERE lo IS NOT NULL
)
SELECT source, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_no,
       strftime(date, '%B') AS month, CAST(quarter(date) AS INTEGER) AS quarter_no, 'Qtr ' || quarter(date) AS quarter,
       CAST(day(date) AS INTEGER) AS day
FROM days
