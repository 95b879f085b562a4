SELECT d.is_weekend, count(DISTINCT d.date_key) AS days, count(*) AS orders,
       CAST(sum(o.gross_amount_usd) AS DECIMAL(38, 2)) AS gross_amount_usd
FROM fct_orders o JOIN dim_dates d ON d.date_key = o.order_date_key
GROUP BY d.is_weekend
