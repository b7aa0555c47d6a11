, j AS (
    SELECT f.order_id, f.order_number, f.prd_key, f.cust_key IS NULL AS no_customer,
           NOT EXISTS (SELECT 1 FROM dim_product p WHERE upper(rtrim(p.prd_key)) = upper(rtrim(f.prd_key))) AS no_product
    FROM fact_orders f
)
SELECT * FROM j WHERE no_customer OR no_product
