SELECT customer_key, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at
FROM fct_web_events
WHERE customer_key IS NOT NULL
GROUP BY customer_key
