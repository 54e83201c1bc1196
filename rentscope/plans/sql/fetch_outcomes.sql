-- Each distinct fetch attempt classified by its HTTP status.
SELECT DISTINCT attempt_id, run_id, url,
       CASE WHEN status = 200 THEN 'ok'
            WHEN status IN (404, 410) THEN 'gone'
            ELSE 'broken' END AS outcome
FROM (SELECT DISTINCT * FROM fetch_log)
