, g AS (
    SELECT category, product_name, GROUPING(category, product_name) > 0 AS is_total,
           CAST(sum(line_sales) AS DECIMAL(38, 2)) AS total_sales,
           CAST(count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_orders
    FROM saved GROUP BY GROUPING SETS ((category, product_name), ())
)
SELECT category, product_name, is_total, total_sales, total_orders,
       CASE WHEN NOT is_total THEN CAST(rank() OVER (PARTITION BY is_total ORDER BY total_sales DESC NULLS LAST) AS INTEGER) END AS sales_rank
FROM g
