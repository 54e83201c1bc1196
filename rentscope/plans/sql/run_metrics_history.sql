-- The run metrics table over every run: listing-card links of the run's rental
-- search pages, the retry worklist size of the latest finished run before it,
-- the run's start date and the volume check against 9000 links.
WITH runs AS (
    SELECT r.run_id, CAST(r.started_at AS DATE) AS report_date,
           (SELECT max(q.run_id) FROM crawl_runs q WHERE q.run_id < r.run_id AND q.status <> 'running') AS previous_run
    FROM crawl_runs r
),
search AS (
    SELECT DISTINCT event_id, run_id, url, content
    FROM page_log
    WHERE handler = 'search' AND NOT contains(url, 'elado')
),
links AS (
    SELECT run_id, count(*) AS links
    FROM (SELECT run_id,
                 unnest(regexp_extract_all(coalesce(CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END, ''),
                                           '<a\s[^>]*>')) AS tag
          FROM search)
    WHERE regexp_matches(tag, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"')
    GROUP BY run_id
),
detail AS (
    SELECT DISTINCT event_id, run_id, url, coalesce(content, '') AS content
    FROM page_log
    WHERE handler = 'detail_log'
),
states AS (
    SELECT run_id,
           CASE WHEN regexp_matches(seg, '^[0-9]+$') THEN TRY_CAST(seg AS BIGINT) END AS id,
           regexp_matches(content, 'class="(?:[^"]*\s)?contact-phone-number(?:\s[^"]*)?"') AS present,
           regexp_extract(content, 'class="(?:[^"]*\s)?contact-phone-number(?:\s[^"]*)?"[^>]*>([^<]*)', 1) AS phone,
           regexp_matches(content, '<img\s[^>]*src="https://flats\.example/images/error-404\.svg"') AS gone
    FROM (SELECT *, regexp_extract(split_part(url, '?', 1), '([^/]*)$', 1) AS seg FROM detail)
),
retried AS (
    SELECT run_id, count(*) AS retried
    FROM (SELECT run_id, id FROM states WHERE id IS NOT NULL
          GROUP BY run_id, id
          HAVING bool_or(present) AND NOT bool_or(present AND phone <> '%number%') AND NOT bool_or(gone))
    GROUP BY run_id
)
SELECT r.run_id, r.report_date,
       coalesce(l.links, 0) AS links,
       coalesce(t.retried, 0) AS retried,
       coalesce(l.links, 0) > 9000 AS volume_ok
FROM runs r
LEFT JOIN links l ON l.run_id = r.run_id
LEFT JOIN retried t ON t.run_id = r.previous_run
