SELECT *, (qty IS NULL OR qty <= 0) AS bad_qty, (unit_price IS NULL OR unit_price < 0) AS bad_price
FROM crm_sales_details WHERE qty IS NULL OR qty <= 0 OR unit_price IS NULL OR unit_price < 0
