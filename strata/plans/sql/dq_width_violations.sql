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
)
SELECT v.table_name, v.column_name, CAST(count(*) AS BIGINT) AS violations, CAST(max(length(v.v)) AS INTEGER) AS max_length
FROM vals v JOIN widths w USING (table_name, column_name)
WHERE length(v.v) > w.width
GROUP BY 1, 2
