SELECT * FROM crm_prd_info WHERE prd_discontinued_date < prd_launch_date
