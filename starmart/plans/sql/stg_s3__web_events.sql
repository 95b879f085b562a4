SELECT * FROM stg_s3__web_events
