SELECT event_date_key, count(*) AS events, count(*) FILTER (WHERE customer_key IS NULL) AS anonymous_events,
       CAST(count(*) FILTER (WHERE customer_key IS NULL) AS DOUBLE) / count(*) AS anonymous_share
FROM fct_web_events
GROUP BY event_date_key
