SELECT *, coalesce(ship_date < order_date, false) AS ship_before_order, coalesce(due_date < order_date, false) AS due_before_order
FROM crm_sales_details WHERE ship_date < order_date OR due_date < order_date
