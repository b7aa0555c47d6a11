-- Silver and Gold rebuilt from the five raw tables, as one chain of CTEs.
-- Reporting date 2025-07-01. Keys match with trailing spaces removed and case ignored.
WITH
params AS (SELECT DATE '2025-07-01' AS as_of),
cust_ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY upper(rtrim(cust_key))
        ORDER BY cust_create_date DESC NULLS LAST, cust_id DESC NULLS LAST,
                 cust_key DESC NULLS LAST, cust_firstname DESC NULLS LAST, cust_lastname DESC NULLS LAST,
                 cust_email DESC NULLS LAST, cust_phone DESC NULLS LAST, cust_gender DESC NULLS LAST) AS rn
    FROM crm_cust_info
),
cust_latest AS (SELECT * EXCLUDE (rn) FROM cust_ranked WHERE rn = 1),
erp_birth AS (
    SELECT upper(rtrim(cust_key)) AS k, count(*) AS n, max(birthdate) AS birthdate
    FROM erp_cust_info GROUP BY 1
),
erp_loc AS (
    SELECT upper(rtrim(cust_key)) AS k, count(*) AS n,
           max({'province': province, 'country': country}) AS loc
    FROM erp_locations GROUP BY 1
),
cust_enriched AS (
    SELECT c.*, b.n AS birth_rows, b.birthdate, l.n AS loc_rows, l.loc.province AS province, l.loc.country AS country
    FROM cust_latest c
    LEFT JOIN erp_birth b ON upper(rtrim(c.cust_key)) = b.k
    LEFT JOIN erp_loc l ON upper(rtrim(c.cust_key)) = l.k
),
customer_violations AS (
    SELECT 'dim_customer' AS table_name, cust_key AS key_value,
           CAST(coalesce(birth_rows, 1) * coalesce(loc_rows, 1) AS BIGINT) AS occurrences
    FROM cust_enriched
    WHERE cust_key IS NOT NULL AND coalesce(birth_rows, 1) * coalesce(loc_rows, 1) > 1
    UNION ALL
    SELECT 'dim_customer', NULL, CAST(count(*) AS BIGINT) FROM crm_cust_info WHERE cust_key IS NULL HAVING count(*) > 0
),
product_violations AS (
    SELECT 'dim_product' AS table_name, CAST(NULL AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
    FROM crm_prd_info WHERE prd_key IS NULL HAVING count(*) > 0
),
dim_customer AS (
    SELECT cust_key, cust_id AS customer_id, trim(cust_firstname) AS first_name, trim(cust_lastname) AS last_name,
           cust_email AS email, cust_phone AS phone,
           CASE WHEN upper(rtrim(cust_gender)) IN ('M', 'MALE') THEN 'Male'
                WHEN upper(rtrim(cust_gender)) IN ('F', 'FEMALE') THEN 'Female'
                ELSE 'Unknown' END AS gender,
           birthdate, province, country, cust_create_date AS created_date
    FROM cust_enriched
    WHERE NOT EXISTS (SELECT 1 FROM customer_violations)
),
prd_ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY upper(rtrim(prd_key))
        ORDER BY prd_launch_date DESC NULLS LAST, prd_id DESC NULLS LAST,
                 prd_key DESC NULLS LAST, prd_name DESC NULLS LAST, prd_category DESC NULLS LAST,
                 prd_subcategory DESC NULLS LAST, prd_cost DESC NULLS LAST, prd_list_price DESC NULLS LAST,
                 prd_discontinued_date DESC NULLS LAST) AS rn
    FROM crm_prd_info
),
dim_product AS (
    SELECT prd_key, prd_id AS product_id, prd_name AS product_name, prd_category AS category,
           prd_cost AS cost, prd_list_price AS list_price, prd_launch_date AS launch_date,
           prd_discontinued_date AS discontinued_date, prd_discontinued_date IS NULL AS is_active
    FROM prd_ranked
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM product_violations)
),
fact_orders AS (
    SELECT s.ord_id AS order_id, s.ord_number AS order_number, c.cust_key, s.prd_key, s.qty, s.unit_price,
           p.cost, s.order_date, s.channel AS order_channel
    FROM crm_sales_details s
    LEFT JOIN dim_customer c ON s.cust_id = c.customer_id
    LEFT JOIN dim_product p ON upper(rtrim(s.prd_key)) = upper(rtrim(p.prd_key))
),
customer_info AS (
    SELECT cust_key, customer_id, first_name, last_name,
           trim(concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))) AS customer_name,
           gender, birthdate,
           CAST(CASE WHEN birthdate IS NULL THEN NULL
                ELSE (year(as_of) - year(birthdate))
                     - CASE WHEN birthdate + to_years(CAST(year(as_of) - year(birthdate) AS INTEGER)) > as_of THEN 1 ELSE 0 END
           END AS INTEGER) AS customer_age,
           CASE WHEN birthdate IS NULL THEN 'Unknown'
                WHEN year(as_of) - year(birthdate) < 25 THEN 'Under 25'
                WHEN year(as_of) - year(birthdate) < 35 THEN '25-34'
                WHEN year(as_of) - year(birthdate) < 45 THEN '35-44'
                WHEN year(as_of) - year(birthdate) < 55 THEN '45-54'
                ELSE '55+' END AS age_group,
           province, created_date,
           CAST(datediff('day', CAST(created_date AS DATE), as_of) AS INTEGER) AS customer_tenure_days,
           CAST(round(CAST(datediff('day', CAST(created_date AS DATE), as_of) AS DECIMAL(18, 0)) / 365.25, 2) AS DECIMAL(10, 2)) AS customer_tenure_years,
           CASE WHEN year(as_of) - year(created_date) <= 1 THEN 'New'
                WHEN year(as_of) - year(created_date) <= 3 THEN 'Regular'
                ELSE 'Loyal' END AS customer_segment
    FROM dim_customer, params
),
product_info AS (
    SELECT prd_key, product_id, product_name, category, cost, list_price,
           CASE WHEN list_price > 2000 THEN 'Luxury' WHEN list_price > 1500 THEN 'Premium'
                WHEN list_price > 1000 THEN 'Mid-Range' ELSE 'Budget' END AS price_tier
    FROM dim_product
),
sales AS (
    SELECT f.order_id, f.cust_key, f.prd_key,
           trim(concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, ''))) AS customer_name,
           c.gender, c.birthdate, c.customer_age, c.age_group, c.province, c.customer_segment,
           p.product_name, p.category, p.price_tier, f.qty, f.unit_price, f.cost,
           CAST(f.order_date AS DATE) AS order_date, f.order_channel,
           f.qty * f.unit_price AS line_sales,
           CASE WHEN f.unit_price IS NOT NULL OR f.cost IS NOT NULL
                THEN f.qty * (coalesce(f.unit_price, 0) - coalesce(f.cost, 0)) END AS line_profit
    FROM fact_orders f
    LEFT JOIN customer_info c ON upper(rtrim(f.cust_key)) = upper(rtrim(c.cust_key))
    LEFT JOIN product_info p ON upper(rtrim(f.prd_key)) = upper(rtrim(p.prd_key))
),
saved AS (
    SELECT *, CAST(month(order_date) AS INTEGER) AS month_number, strftime(order_date, '%b') AS month
    FROM sales WHERE order_date >= DATE '2021-01-01' AND order_date < DATE '2022-01-01'
),
calendar AS (
    SELECT CAST(d AS DATE) AS date, year(d) AS year, month(d) AS month_number, strftime(d, '%b') AS month,
           strftime(d, '%Y-%m') AS year_month, 'Q' || quarter(d) AS quarter
    FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sales) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
