, widths(table_name, column_name, width) AS (VALUES
    ('crm_cust_info', 'cust_key', 35), ('crm_cust_info', 'cust_firstname', 100), ('crm_cust_info', 'cust_lastname', 100),
    ('crm_cust_info', 'cust_email', 120), ('crm_cust_info', 'cust_phone', 20), ('crm_cust_info', 'cust_gender', 10),
    ('crm_prd_info', 'prd_key', 35), ('crm_prd_info', 'prd_name', 150), ('crm_prd_info', 'prd_category', 50),
    ('crm_prd_info', 'prd_subcategory', 50),
    ('crm_sales_details', 'ord_number', 35), ('crm_sales_details', 'prd_key', 35), ('crm_sales_details', 'channel', 20),
    ('crm_sales_details', 'status', 20),
    ('erp_cust_info', 'cust_key', 35),
    ('erp_locations', 'cust_key', 35), ('erp_locations', 'street_address', 150), ('erp_locations', 'city', 50),
    ('erp_locations', 'province', 10), ('erp_locations', 'postal_code', 10), ('erp_locations', 'country', 50)
),
vals AS (
    SELECT 'crm_cust_info' AS table_name, c.column_name, c.v
    FROM crm_cust_info UNPIVOT INCLUDE NULLS (v FOR column_name IN (cust_key, cust_firstname, cust_lastname, cust_email, cust_phone, cust_gender)) c
    UNION ALL
    SELECT 'crm_prd_info', c.column_name, c.v
    FROM crm_prd_info UNPIVOT INCLUDE NULLS (v FOR column_name IN (prd_key, prd_name, prd_category, prd_subcategory)) c
    UNION ALL
    SELECT 'crm_sales_details', c.column_name, c.v
    FROM crm_sales_details UNPIVOT INCLUDE NULLS (v FOR column_name IN (ord_number, prd_key, channel, status)) c
    UNION ALL
    SELECT 'erp_cust_info', 'cust_key', cust_key FROM erp_cust_info
    UNION ALL
    SELECT 'erp_locations', c.column_name, c.v
    FROM erp_locations UNPIVOT INCLUDE NULLS (v FOR column_name IN (cust_key, street_address, city, province, postal_code, country)) c
),
orphans AS (
    SELECT f.cust_key IS NULL AS no_customer,
           NOT EXISTS (SELECT 1 FROM dim_product p WHERE upper(rtrim(p.prd_key)) = upper(rtrim(f.prd_key))) AS no_product
    FROM fact_orders f
),
recon AS (
    SELECT (SELECT count(DISTINCT upper(rtrim(cust_key))) FROM crm_cust_info) = (SELECT count(*) FROM dim_customer) AS m
    UNION ALL SELECT (SELECT count(DISTINCT upper(rtrim(prd_key))) FROM crm_prd_info) = (SELECT count(*) FROM dim_product)
    UNION ALL SELECT (SELECT count(*) FROM crm_sales_details) = (SELECT count(*) FROM fact_orders)
    UNION ALL SELECT (SELECT count(*) FROM fact_orders) = (SELECT count(*) FROM sales)
)
SELECT 'null_customer_ids' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM crm_cust_info WHERE cust_id IS NULL
UNION ALL SELECT 'duplicate_customer_ids', CAST(count(*) AS BIGINT)
    FROM (SELECT cust_id FROM crm_cust_info WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING count(*) > 1)
UNION ALL SELECT 'product_date_ranges', CAST(count(*) AS BIGINT) FROM crm_prd_info WHERE prd_discontinued_date < prd_launch_date
UNION ALL SELECT 'order_date_sequence', CAST(count(*) AS BIGINT) FROM crm_sales_details WHERE ship_date < order_date OR due_date < order_date
UNION ALL SELECT 'sales_values', CAST(count(*) AS BIGINT) FROM crm_sales_details
    WHERE qty IS NULL OR qty <= 0 OR unit_price IS NULL OR unit_price < 0
UNION ALL SELECT 'orphan_customers', CAST(count(*) FILTER (WHERE no_customer) AS BIGINT) FROM orphans
UNION ALL SELECT 'orphan_products', CAST(count(*) FILTER (WHERE no_product) AS BIGINT) FROM orphans
UNION ALL SELECT 'key_violations', CAST((SELECT count(*) FROM customer_violations) + (SELECT count(*) FROM product_violations) AS BIGINT)
UNION ALL SELECT 'width_violations', CAST(count(*) AS BIGINT) FROM vals v JOIN widths w USING (table_name, column_name) WHERE length(v.v) > w.width
UNION ALL SELECT 'unreconciled_layers', CAST(count(*) FILTER (WHERE NOT m) AS BIGINT) FROM recon
