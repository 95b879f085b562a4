SELECT c.customer_key, c.customer_id, c.full_name, c.country_code,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.gross_amount_usd, 0) AS DECIMAL(38, 2)) AS gross_amount_usd,
       o.last_order_date_key,
       CAST(coalesce(w.web_events, 0) AS BIGINT) AS web_events,
       CAST(coalesce(w.sessions, 0) AS BIGINT) AS sessions,
       w.last_event_at
FROM dim_customers c
LEFT JOIN (SELECT customer_key, count(*) AS orders, sum(gross_amount_usd) AS gross_amount_usd,
                  max(order_date_key) AS last_order_date_key FROM fct_orders GROUP BY 1) o
  ON o.customer_key = c.customer_key
LEFT JOIN (SELECT customer_key, count(*) AS web_events, count(DISTINCT session_id) AS sessions,
                  max(event_at) AS last_event_at FROM fct_web_events WHERE customer_key IS NOT NULL GROUP BY 1) w
  ON w.customer_key = c.customer_key
