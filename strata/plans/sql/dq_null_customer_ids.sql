SELECT * FROM crm_cust_info WHERE cust_id IS NULL
