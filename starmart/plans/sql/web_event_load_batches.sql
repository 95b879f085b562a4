SELECT _loaded_at, count(*) AS rows, count(DISTINCT event_id) AS distinct_event_ids,
       min(event_at) AS min_event_at, max(event_at) AS max_event_at,
       count(*) FILTER (WHERE event_at IS NULL) AS null_event_at
FROM (
    SELECT _loaded_at, event_id,
           CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(replace(event_timestamp, 'T', ' ') AS TIMESTAMP) END AS event_at
    FROM raw_web_events
)
GROUP BY _loaded_at
