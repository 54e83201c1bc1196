-- Follow-on result pages of each search start page: pages 2 .. total div 20 + 1,
-- from the latest start page, if it has listing cards and a readable total.
WITH starts AS (
    SELECT DISTINCT url FROM start_urls WHERE handler = 'search'
),
pages AS (
    SELECT DISTINCT p.event_id, p.url, p.fetched_at, p.content
    FROM page_log p JOIN starts s ON p.url = s.url
    WHERE p.handler = 'search'
),
sources AS (
    SELECT event_id, url, fetched_at,
           CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END AS html
    FROM pages
),
read AS (
    SELECT event_id, url, fetched_at,
           len(list_filter(regexp_extract_all(coalesce(html, ''), '<a\s[^>]*>'),
                           lambda t: regexp_matches(t, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"'))) AS cards,
           TRY_CAST(regexp_replace(replace(replace(replace(
               list_filter(regexp_extract_all(coalesce(html, ''), '(?:^|>)([^<]*)', 1), lambda t: contains(t, 'találat'))[1],
               '&nbsp;', chr(160)), '&#160;', chr(160)), 'találat', ''), '[\s\pZ\x{85}\x{0B}]', '', 'g') AS BIGINT) AS total
    FROM sources
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, event_id DESC) AS rn
    FROM read
)
SELECT url, CAST(page AS INTEGER) AS page, url || '?page=' || CAST(page AS VARCHAR) AS page_url
FROM (SELECT url, unnest(generate_series(2, total // 20 + 1)) AS page FROM latest WHERE rn = 1 AND cards > 0 AND total // 20 + 1 >= 2)
