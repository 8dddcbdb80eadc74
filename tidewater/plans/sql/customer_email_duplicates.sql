SELECT lower(trim(email)) AS email_norm, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids, count(DISTINCT email) AS variants
FROM shop_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
