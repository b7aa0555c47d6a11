, g AS (
    SELECT category,
           CAST(count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_orders
    FROM saved GROUP BY 1
)
SELECT category, total_orders, CAST(total_orders AS DOUBLE) / CAST(sum(total_orders) OVER () AS DOUBLE) AS order_share
FROM g
