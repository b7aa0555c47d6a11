, g AS (
    SELECT order_channel,
           CAST(count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_orders,
           CAST(sum(line_sales) AS DECIMAL(38, 2)) AS ts,
           CAST(count(category) AS BIGINT) AS category_count
    FROM saved WHERE month = 'Dec' AND customer_segment = 'Loyal' GROUP BY 1
)
SELECT order_channel, total_orders,
       CASE WHEN ts IS NULL THEN NULL WHEN total_orders = 0 THEN 0.0 ELSE CAST(ts AS DOUBLE) / CAST(total_orders AS DOUBLE) END AS avg_order_value,
       CAST(total_orders AS DOUBLE) / CAST(sum(total_orders) OVER () AS DOUBLE) AS order_share,
       category_count,
       CAST(rank() OVER (ORDER BY total_orders DESC) AS INTEGER) AS orders_rank
FROM g
