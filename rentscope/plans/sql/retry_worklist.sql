-- Listings to fetch again, over the detail-log pages of the last finished run:
-- some page shows a phone element, none shows a revealed number (text other than
-- the placeholder), none shows the error image.
WITH last_run AS (
    SELECT max(run_id) AS run_id FROM crawl_runs WHERE status <> 'running'
),
pages AS (
    SELECT DISTINCT p.event_id, p.url, coalesce(p.content, '') AS content
    FROM page_log p JOIN last_run r ON p.run_id = r.run_id
    WHERE p.handler = 'detail_log'
),
states AS (
    SELECT CASE WHEN regexp_matches(seg, '^[0-9]+$') THEN TRY_CAST(seg AS BIGINT) END AS id,
           regexp_matches(content, 'class="(?:[^"]*\s)?contact-phone-number(?:\s[^"]*)?"') AS present,
           regexp_extract(content, 'class="(?:[^"]*\s)?contact-phone-number(?:\s[^"]*)?"[^>]*>([^<]*)', 1) AS phone,
           regexp_matches(content, '<img\s[^>]*src="https://flats\.example/images/error-404\.svg"') AS gone
    FROM (SELECT *, regexp_extract(split_part(url, '?', 1), '([^/]*)$', 1) AS seg FROM pages)
)
SELECT id, 'https://flats.example/' || CAST(id AS VARCHAR) AS url
FROM states
WHERE id IS NOT NULL
GROUP BY id
HAVING bool_or(present) AND NOT bool_or(present AND phone <> '%number%') AND NOT bool_or(gone)
