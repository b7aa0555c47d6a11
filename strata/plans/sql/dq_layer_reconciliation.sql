SELECT 'customers' AS check_name, s AS source_rows, t AS target_rows, s = t AS matched
FROM (SELECT (SELECT CAST(count(DISTINCT upper(rtrim(cust_key))) AS BIGINT) FROM crm_cust_info) AS s,
             (SELECT CAST(count(*) AS BIGINT) FROM dim_customer) AS t)
UNION ALL
SELECT 'products', s, t, s = t
FROM (SELECT (SELECT CAST(count(DISTINCT upper(rtrim(prd_key))) AS BIGINT) FROM crm_prd_info) AS s,
             (SELECT CAST(count(*) AS BIGINT) FROM dim_product) AS t)
UNION ALL
SELECT 'sales_silver', s, t, s = t
FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM crm_sales_details) AS s, (SELECT CAST(count(*) AS BIGINT) FROM fact_orders) AS t)
UNION ALL
SELECT 'sales_gold', s, t, s = t
FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM fact_orders) AS s, (SELECT CAST(count(*) AS BIGINT) FROM sales) AS t)
