SELECT event_id, session_id, customer_id, event_type, page_url, event_timestamp, _loaded_at
FROM raw_web_events
WHERE event_timestamp IS NOT NULL
  AND (NOT regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       OR TRY_CAST(replace(event_timestamp, 'T', ' ') AS TIMESTAMP) IS NULL)
