SELECT order_date_key, currency_code, count(*) AS orders,
       CAST(sum(gross_amount_usd) AS DECIMAL(38, 2)) AS gross_amount_usd,
       CAST(sum(gross_amount_local) AS DECIMAL(38, 2)) AS gross_amount_local
FROM fct_orders
GROUP BY order_date_key, currency_code
