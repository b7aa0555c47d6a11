SELECT 'gold.dim_customer_info' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_info
UNION ALL SELECT 'gold.dim_product_info', CAST(count(*) AS BIGINT) FROM product_info
UNION ALL SELECT 'gold.sales_analytics', CAST(count(*) AS BIGINT) FROM sales
