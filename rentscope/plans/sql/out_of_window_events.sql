-- Distinct page events outside their run's window or of an unknown run.
SELECT p.event_id, p.run_id, p.fetched_at,
       CASE WHEN r.run_id IS NULL THEN 'unknown_run'
            WHEN p.fetched_at < r.started_at THEN 'early'
            ELSE 'late' END AS problem
FROM (SELECT DISTINCT event_id, run_id, fetched_at, handler, url, content FROM page_log) p
LEFT JOIN crawl_runs r ON r.run_id = p.run_id
WHERE r.run_id IS NULL
   OR p.fetched_at < r.started_at
   OR (r.finished_at IS NOT NULL AND p.fetched_at > r.finished_at)
