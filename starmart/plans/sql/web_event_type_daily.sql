SELECT event_date_key, event_type, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT customer_key) AS known_customers
FROM fct_web_events
GROUP BY event_date_key, event_type
