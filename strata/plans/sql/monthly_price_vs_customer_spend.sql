, g AS (
    SELECT month_number, month, CAST(sum(line_sales) AS DECIMAL(38, 2)) AS ts, CAST(sum(qty) AS BIGINT) AS tq,
           CAST(count(DISTINCT cust_key) + max(CASE WHEN cust_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS uc
    FROM saved GROUP BY 1, 2
),
m AS (
    SELECT month_number, month,
           CASE WHEN ts IS NULL THEN NULL WHEN uc IS NULL OR uc = 0 THEN 0.0 ELSE CAST(ts AS DOUBLE) / CAST(uc AS DOUBLE) END AS sales_per_customer,
           CASE WHEN ts IS NULL THEN NULL WHEN tq IS NULL OR tq = 0 THEN 0.0 ELSE CAST(ts AS DOUBLE) / CAST(tq AS DOUBLE) END AS avg_selling_price
    FROM g
)
SELECT * FROM m
