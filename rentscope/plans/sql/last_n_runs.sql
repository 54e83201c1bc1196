-- Search page versions of the last finished run (handler 'search', n = 1).
SELECT DISTINCT event_id, run_id, url, fetched_at
FROM page_log
WHERE handler = 'search'
  AND run_id IN (SELECT run_id FROM crawl_runs WHERE status <> 'running' ORDER BY run_id DESC LIMIT 1)
