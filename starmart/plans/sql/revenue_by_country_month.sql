SELECT CAST(f.order_date_key // 100 AS INTEGER) AS order_month, c.country_code, count(*) AS orders,
       count(DISTINCT f.customer_key) AS customers, CAST(sum(f.gross_amount_usd) AS DECIMAL(38, 2)) AS gross_amount_usd
FROM fct_orders f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY 1, 2
