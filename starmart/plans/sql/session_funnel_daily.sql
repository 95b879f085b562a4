SELECT CAST(strftime(first_at, '%Y%m%d') AS INTEGER) AS session_date_key, count(*) AS sessions,
       count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE checked_out) AS checked_out
FROM (
    SELECT session_id, min(event_at) AS first_at,
           coalesce(bool_or(event_type = 'product_view'), false) AS viewed,
           coalesce(bool_or(event_type = 'add_to_cart'), false) AS carted,
           coalesce(bool_or(event_type = 'checkout'), false) AS checked_out
    FROM fct_web_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
WHERE first_at IS NOT NULL
GROUP BY 1
