-- (run, url) pairs whose attempts all failed.
SELECT run_id, url,
       count(*) AS attempts,
       bool_or(coalesce(status IN (404, 410), false)) AS gone,
       first(error ORDER BY attempted_at DESC, attempt_id DESC) AS last_error
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY run_id, url
HAVING NOT bool_or(coalesce(status = 200, false))
