SELECT status, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT ord_id) + max(CASE WHEN ord_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders,
       CAST(sum(qty * unit_price) AS DECIMAL(38, 2)) AS total_sales
FROM crm_sales_details GROUP BY status
