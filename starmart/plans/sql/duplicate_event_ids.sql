SELECT event_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (session_id, customer_id, event_type, page_url, event_at)) AS BIGINT) AS versions
FROM stg_s3__web_events
GROUP BY event_id
HAVING count(*) > 1
