SELECT customer_key, count(*) AS orders, min(order_date_key) AS first_order_date_key,
       max(order_date_key) AS last_order_date_key, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(gross_amount_usd) AS DECIMAL(38, 2)) AS gross_amount_usd
FROM fct_orders
GROUP BY customer_key
