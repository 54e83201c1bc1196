-- The report of the current run: listing-card links of its rental search pages,
-- the size of the retry worklist of the last finished run, and the volume check
-- against the default minimum of 9000 links.
WITH current_run AS (
    SELECT max(run_id) AS run_id FROM crawl_runs
),
search AS (
    SELECT DISTINCT p.event_id, p.url, p.content
    FROM page_log p JOIN current_run r ON p.run_id = r.run_id
    WHERE p.handler = 'search' AND NOT contains(p.url, 'elado')
),
links AS (
    SELECT count(*) AS links
    FROM (SELECT unnest(regexp_extract_all(coalesce(CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END, ''),
                                           '<a\s[^>]*>')) AS tag FROM search)
    WHERE regexp_matches(tag, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"')
),
retried AS (
    SELECT count(*) AS retried FROM ({{retry_worklist}})
)
SELECT (SELECT run_id FROM current_run) AS run_id,
       current_date AS report_date,
       l.links, r.retried, l.links > 9000 AS volume_ok
FROM links l, retried r
