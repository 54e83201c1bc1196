-- What the dedup stream leaves: one row per distinct page event.
SELECT DISTINCT event_id, handler, run_id, url, fetched_at
FROM (SELECT DISTINCT * FROM page_log)
