SELECT 'bronze_customers' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info
UNION ALL SELECT 'silver_customers', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'gold_sales', CAST(count(*) AS BIGINT) FROM sales
