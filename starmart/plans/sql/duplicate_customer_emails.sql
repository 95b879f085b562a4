SELECT email, count(*) AS accounts, min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
FROM stg_postgres__customers
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
