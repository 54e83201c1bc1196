-- Per run: urls registered by its cutoff and those of them fetched with status 200.
WITH r AS (
    SELECT run_id, status, coalesce(finished_at, started_at + INTERVAL 3 HOUR) AS cutoff
    FROM crawl_runs),
u AS (SELECT DISTINCT url, registered_at FROM url_registry),
ok AS (SELECT DISTINCT run_id, url FROM fetch_log WHERE status = 200),
reg AS (
    SELECT r.run_id, count(DISTINCT u.url) AS n
    FROM r JOIN u ON u.registered_at <= r.cutoff
    GROUP BY r.run_id),
fet AS (
    SELECT r.run_id, count(DISTINCT ok.url) AS n
    FROM r JOIN ok ON ok.run_id = r.run_id
    WHERE EXISTS (SELECT 1 FROM u WHERE u.url = ok.url AND u.registered_at <= r.cutoff)
    GROUP BY r.run_id)
SELECT r.run_id, r.status,
       coalesce(reg.n, 0) AS registered,
       coalesce(fet.n, 0) AS fetched,
       CASE WHEN coalesce(reg.n, 0) > 0 THEN coalesce(fet.n, 0) / reg.n END AS share
FROM r LEFT JOIN reg ON reg.run_id = r.run_id LEFT JOIN fet ON fet.run_id = r.run_id
