SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', CAST(count(*) AS BIGINT) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', CAST(count(*) AS BIGINT) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_info', CAST(count(*) AS BIGINT) FROM erp_cust_info
UNION ALL SELECT 'erp_locations', CAST(count(*) AS BIGINT) FROM erp_locations
