SELECT * FROM fct_web_events
