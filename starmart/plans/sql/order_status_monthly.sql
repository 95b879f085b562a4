SELECT CAST(order_date_key // 100 AS INTEGER) AS order_month, order_status, count(*) AS orders,
       CAST(sum(gross_amount_usd) AS DECIMAL(38, 2)) AS gross_amount_usd
FROM fct_orders
GROUP BY 1, 2
