-- Search page events of the largest run.
SELECT DISTINCT event_id, url, fetched_at
FROM page_log
WHERE handler = 'search' AND run_id = (SELECT max(run_id) FROM crawl_runs)
