-- Earliest saved version per (handler, url).
SELECT handler, url, event_id, run_id, fetched_at
FROM page_log
WHERE content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY handler, url ORDER BY fetched_at, event_id) = 1
