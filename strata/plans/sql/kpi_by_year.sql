, g AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales,
           CAST(sum(line_profit) AS DECIMAL(38, 2)) AS gross_profit,
           CAST(count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_orders,
           CAST(count(DISTINCT cust_key) + max(CASE WHEN cust_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unique_customers
    FROM sales GROUP BY 1
)
SELECT order_year, total_sales, gross_profit, total_orders, unique_customers,
       CASE WHEN gross_profit IS NULL THEN NULL WHEN total_sales IS NULL OR total_sales = 0 THEN 0.0 ELSE CAST(gross_profit AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS profit_margin,
       CASE WHEN total_sales IS NULL THEN NULL WHEN total_orders = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / CAST(total_orders AS DOUBLE) END AS avg_order_value
FROM g
