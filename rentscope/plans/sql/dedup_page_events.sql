-- One row per distinct page_log row with its number of deliveries.
SELECT event_id, handler, run_id, url, fetched_at, count(*) AS copies
FROM page_log
GROUP BY event_id, handler, run_id, url, fetched_at, content
