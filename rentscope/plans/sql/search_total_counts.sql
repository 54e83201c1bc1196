-- The total on each search start page: the first text node containing 'találat',
-- with that word and every Unicode white space removed, as an integer.
WITH starts AS (
    SELECT DISTINCT url FROM start_urls WHERE handler = 'search'
),
pages AS (
    SELECT DISTINCT p.event_id, p.url, p.run_id, p.content
    FROM page_log p JOIN starts s ON p.url = s.url
    WHERE p.handler = 'search'
),
sources AS (
    SELECT event_id, url, run_id,
           CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END AS html
    FROM pages
),
texts AS (
    SELECT event_id, url, run_id,
           list_filter(regexp_extract_all(coalesce(html, ''), '(?:^|>)([^<]*)', 1), lambda t: contains(t, 'találat'))[1] AS t
    FROM sources
)
SELECT event_id, url, run_id,
       TRY_CAST(regexp_replace(replace(replace(replace(t, '&nbsp;', chr(160)), '&#160;', chr(160)), 'találat', ''),
                               '[\s\pZ\x{85}\x{0B}]', '', 'g') AS BIGINT) AS total
FROM texts
