SELECT d.date_key, d.date_day,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.gross_amount_usd, 0) AS DECIMAL(38, 2)) AS gross_amount_usd,
       CAST(coalesce(s.spend_usd, 0) AS DECIMAL(22, 2)) AS spend_usd,
       CAST(coalesce(w.events, 0) AS BIGINT) AS events,
       CAST(coalesce(w.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(c.new_customers, 0) AS BIGINT) AS new_customers
FROM dim_dates d
LEFT JOIN (SELECT order_date_key, count(*) AS orders, sum(gross_amount_usd) AS gross_amount_usd FROM fct_orders GROUP BY 1) o
  ON o.order_date_key = d.date_key
LEFT JOIN (SELECT spend_date_key, sum(spend_usd) AS spend_usd FROM fct_marketing_spend GROUP BY 1) s
  ON s.spend_date_key = d.date_key
LEFT JOIN (SELECT event_date_key, count(*) AS events, count(DISTINCT session_id) AS sessions FROM fct_web_events GROUP BY 1) w
  ON w.event_date_key = d.date_key
LEFT JOIN (SELECT CAST(created_at AS DATE) AS day, count(*) AS new_customers FROM dim_customers GROUP BY 1) c
  ON c.day = d.date_day
