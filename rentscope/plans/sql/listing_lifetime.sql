-- First and last sighting of every listing in rental search results, its number
-- of cards, and the first time its detail-log page showed the error image.
WITH pages AS (
    SELECT DISTINCT event_id, url, fetched_at, content
    FROM page_log
    WHERE handler = 'search' AND NOT contains(url, 'elado')
),
sources AS (
    SELECT event_id, fetched_at,
           CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END AS html
    FROM pages
),
tags AS (
    SELECT fetched_at, unnest(regexp_extract_all(coalesce(html, ''), '<a\s[^>]*>')) AS tag
    FROM sources
),
cards AS (
    SELECT fetched_at,
           regexp_extract(tag, '\sdata-listing-id="([^"]*)"', 1) AS id_text,
           regexp_matches(tag, '\sdata-listing-id=') AS has_id
    FROM tags
    WHERE regexp_matches(tag, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"')
),
seen AS (
    SELECT TRY_CAST(id_text AS BIGINT) AS id,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings
    FROM cards
    WHERE has_id AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
    GROUP BY 1
),
gone AS (
    SELECT url, min(fetched_at) AS gone_at
    FROM page_log
    WHERE handler = 'detail_log'
      AND regexp_matches(coalesce(content, ''), '<img\s[^>]*src="https://flats\.example/images/error-404\.svg"')
    GROUP BY url
)
SELECT s.id, s.first_seen, s.last_seen, s.sightings, g.gone_at
FROM seen s LEFT JOIN gone g ON g.url = 'https://flats.example/' || CAST(s.id AS VARCHAR)
