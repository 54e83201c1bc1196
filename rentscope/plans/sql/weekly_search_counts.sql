-- Rental search pages per UTC calendar week (Monday start): pages, listing
-- cards and distinct integer listing ids of those cards.
WITH pages AS (
    SELECT DISTINCT event_id, url, fetched_at, content
    FROM page_log
    WHERE handler = 'search' AND NOT contains(url, 'elado')
),
sources AS (
    SELECT event_id, CAST(date_trunc('week', fetched_at) AS DATE) AS week_start,
           CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END AS html
    FROM pages
),
cards AS (
    SELECT week_start, tag
    FROM (SELECT week_start, unnest(regexp_extract_all(coalesce(html, ''), '<a\s[^>]*>')) AS tag FROM sources)
    WHERE regexp_matches(tag, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"')
),
per_week_cards AS (
    SELECT week_start, count(*) AS cards,
           count(DISTINCT TRY_CAST(regexp_extract(tag, '\sdata-listing-id="([^"]*)"', 1) AS BIGINT)) AS listings
    FROM cards
    GROUP BY 1
)
SELECT s.week_start, count(*) AS pages,
       coalesce(max(c.cards), 0) AS cards, coalesce(max(c.listings), 0) AS listings
FROM sources s LEFT JOIN per_week_cards c ON c.week_start = s.week_start
GROUP BY s.week_start
