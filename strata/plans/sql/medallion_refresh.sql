SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info
UNION ALL SELECT 'bronze', 'crm_prd_info', CAST(count(*) AS BIGINT) FROM crm_prd_info
UNION ALL SELECT 'bronze', 'crm_sales_details', CAST(count(*) AS BIGINT) FROM crm_sales_details
UNION ALL SELECT 'bronze', 'erp_cust_info', CAST(count(*) AS BIGINT) FROM erp_cust_info
UNION ALL SELECT 'bronze', 'erp_locations', CAST(count(*) AS BIGINT) FROM erp_locations
UNION ALL SELECT 'silver', 'dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'silver', 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'silver', 'fact_orders', CAST(count(*) AS BIGINT) FROM fact_orders
UNION ALL SELECT 'gold', 'sales_analytics', CAST(count(*) AS BIGINT) FROM sales
