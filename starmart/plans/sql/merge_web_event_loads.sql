, stamped AS (
    SELECT event_id, session_id,
           CASE WHEN customer_id IS NOT NULL THEN md5(CAST(CAST(round(CAST(customer_id AS DECIMAL(38, 6)), 0) AS BIGINT) AS VARCHAR)) END AS customer_key,
           lower(event_type) AS event_type, page_url, _loaded_at,
           CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(replace(event_timestamp, 'T', ' ') AS TIMESTAMP) END AS event_at
    FROM raw_web_events
)
SELECT event_id, session_id, customer_key, CAST(strftime(event_at, '%Y%m%d') AS INTEGER) AS event_date_key,
       event_type, page_url, event_at, _loaded_at
FROM stamped
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC, event_at DESC NULLS LAST, event_type DESC NULLS LAST,
                           page_url DESC NULLS LAST, session_id DESC NULLS LAST, customer_key DESC NULLS LAST) = 1
