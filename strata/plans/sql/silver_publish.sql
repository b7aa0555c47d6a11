SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'fact_orders', CAST(count(*) AS BIGINT) FROM fact_orders
