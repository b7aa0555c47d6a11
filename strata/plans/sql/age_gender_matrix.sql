, g AS (
    SELECT age_group, gender, GROUPING(gender) = 1 AS is_total,
           CAST(sum(line_sales) AS DECIMAL(38, 2)) AS ts,
           CAST(count(DISTINCT cust_key) + max(CASE WHEN cust_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS uc
    FROM saved GROUP BY GROUPING SETS ((age_group, gender), (age_group))
)
SELECT age_group, gender, is_total,
       CASE WHEN uc IS NULL OR uc = 0 THEN 0.0 ELSE CAST(ts AS DOUBLE) / CAST(uc AS DOUBLE) END AS sales_per_customer
FROM g WHERE ts IS NOT NULL
