SELECT session_id, max(customer_key) AS customer_key, count(*) AS events,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at,
       (epoch_us(max(event_at)) - epoch_us(min(event_at))) // 1000000 AS duration_seconds,
       coalesce(bool_or(event_type = 'checkout'), false) AS checkout
FROM fct_web_events
WHERE session_id IS NOT NULL
GROUP BY session_id
