SELECT c.customer_key, c.customer_id, c.created_at, w.first_event_at, o.first_order_date_key,
       CAST(date_diff('day', CAST(w.first_event_at AS DATE), strptime(CAST(o.first_order_date_key AS VARCHAR), '%Y%m%d')::DATE) AS INTEGER) AS days_to_first_order
FROM dim_customers c
LEFT JOIN (SELECT customer_key, min(event_at) AS first_event_at FROM fct_web_events
           WHERE customer_key IS NOT NULL GROUP BY 1) w ON w.customer_key = c.customer_key
LEFT JOIN (SELECT customer_key, min(order_date_key) AS first_order_date_key FROM fct_orders GROUP BY 1) o
  ON o.customer_key = c.customer_key
