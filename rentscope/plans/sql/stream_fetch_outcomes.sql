-- Fetch outcomes per run and handler, each attempt counted once.
SELECT run_id, handler,
       CASE WHEN status = 200 THEN 'ok' WHEN status IN (404, 410) THEN 'gone' ELSE 'broken' END AS outcome,
       count(*) AS attempts
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY 1, 2, 3
