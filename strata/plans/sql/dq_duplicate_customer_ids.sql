SELECT cust_id, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT upper(rtrim(cust_key))) AS BIGINT) AS distinct_keys
FROM crm_cust_info WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING count(*) > 1
