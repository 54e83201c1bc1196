-- Detail urls for the next visit: forced retries of the last finished run, plus
-- card links of the current run's rental search pages not yet registered.
WITH current_run AS (
    SELECT max(run_id) AS run_id FROM crawl_runs
),
last_finished AS (
    SELECT max(run_id) AS run_id FROM crawl_runs WHERE status <> 'running'
),
search AS (
    SELECT DISTINCT p.event_id, p.url, p.content
    FROM page_log p JOIN current_run r ON p.run_id = r.run_id
    WHERE p.handler = 'search' AND NOT contains(p.url, 'elado')
),
tags AS (
    SELECT unnest(regexp_extract_all(coalesce(CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END, ''),
                                     '<a\s[^>]*>')) AS tag
    FROM search
),
links AS (
    SELECT DISTINCT 'https://flats.example' || split_part(
               replace(replace(replace(replace(replace(regexp_extract(tag, '\shref="([^"]*)"', 1),
                   '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '?', 1) AS url
    FROM tags
    WHERE regexp_matches(tag, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"') AND regexp_matches(tag, '\shref="')
),
detail AS (
    SELECT DISTINCT p.event_id, p.url, coalesce(p.content, '') AS content
    FROM page_log p JOIN last_finished r ON p.run_id = r.run_id
    WHERE p.handler = 'detail_log'
),
states AS (
    SELECT CASE WHEN regexp_matches(seg, '^[0-9]+$') THEN TRY_CAST(seg AS BIGINT) END AS id,
           regexp_matches(content, 'class="(?:[^"]*\s)?contact-phone-number(?:\s[^"]*)?"') AS present,
           regexp_extract(content, 'class="(?:[^"]*\s)?contact-phone-number(?:\s[^"]*)?"[^>]*>([^<]*)', 1) AS phone,
           regexp_matches(content, '<img\s[^>]*src="https://flats\.example/images/error-404\.svg"') AS gone
    FROM (SELECT *, regexp_extract(split_part(url, '?', 1), '([^/]*)$', 1) AS seg FROM detail)
),
retries AS (
    SELECT 'https://flats.example/' || CAST(id AS VARCHAR) AS url
    FROM states WHERE id IS NOT NULL
    GROUP BY id
    HAVING bool_or(present) AND NOT bool_or(present AND phone <> '%number%') AND NOT bool_or(gone)
)
SELECT url, 'retry' AS reason FROM retries
UNION ALL
SELECT l.url, 'new' AS reason
FROM links l
WHERE l.url NOT IN (SELECT url FROM retries)
  AND l.url NOT IN (SELECT url FROM url_registry)
