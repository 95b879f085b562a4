SELECT d.date_key, d.date_day,
       CAST(coalesce(s.spend_usd, 0) AS DECIMAL(22, 2)) AS spend_usd,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.gross_amount_usd, 0) AS DECIMAL(38, 2)) AS gross_amount_usd,
       CASE WHEN coalesce(s.spend_usd, 0) <> 0
            THEN CAST(coalesce(o.gross_amount_usd, 0) AS DOUBLE) / CAST(s.spend_usd AS DOUBLE) END AS revenue_per_spend
FROM dim_dates d
LEFT JOIN (SELECT spend_date_key, sum(spend_usd) AS spend_usd FROM fct_marketing_spend GROUP BY 1) s
  ON s.spend_date_key = d.date_key
LEFT JOIN (SELECT order_date_key, count(*) AS orders, sum(gross_amount_usd) AS gross_amount_usd FROM fct_orders GROUP BY 1) o
  ON o.order_date_key = d.date_key
