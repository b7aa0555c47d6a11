, g AS (
    SELECT month_number, month, CAST(sum(line_profit) AS DECIMAL(38, 2)) AS gp,
           CAST(count(DISTINCT cust_key) + max(CASE WHEN cust_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS uc
    FROM saved GROUP BY 1, 2
)
SELECT month_number, month,
       CASE WHEN gp IS NULL THEN NULL WHEN uc IS NULL OR uc = 0 THEN 0.0 ELSE CAST(gp AS DOUBLE) / CAST(uc AS DOUBLE) END AS profit_per_customer,
       uc AS unique_customers
FROM g
