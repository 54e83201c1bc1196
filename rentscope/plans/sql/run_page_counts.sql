-- Pages per run and handler from distinct page_log rows; repeats are the surplus copies.
WITH d AS (SELECT DISTINCT * FROM page_log),
     c AS (SELECT run_id, handler, count(*) AS n FROM page_log GROUP BY run_id, handler)
SELECT d.run_id, d.handler, r.status,
       count(*) AS pages,
       count(*) FILTER (WHERE d.content IS NULL) AS empty,
       any_value(c.n) - count(*) AS repeats,
       min(d.fetched_at) AS first_at,
       max(d.fetched_at) AS last_at
FROM d
JOIN c ON c.run_id = d.run_id AND c.handler = d.handler
LEFT JOIN crawl_runs r ON r.run_id = d.run_id
GROUP BY d.run_id, d.handler, r.status
