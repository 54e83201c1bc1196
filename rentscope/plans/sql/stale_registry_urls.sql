-- Registered urls not visited in the last 7 runs, or never.
SELECT url, max(last_run_id) AS last_run_id, max(last_run_id) IS NULL AS never
FROM url_registry
GROUP BY url
HAVING max(last_run_id) IS NULL
    OR max(last_run_id) < (
        SELECT CASE WHEN count(*) = 7 THEN min(run_id) END
        FROM (SELECT DISTINCT run_id FROM crawl_runs ORDER BY run_id DESC LIMIT 7)
    )
