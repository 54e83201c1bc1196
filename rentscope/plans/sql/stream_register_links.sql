-- Card links of rental search pages not yet in the registry, with the earliest
-- fetch time of a page carrying them.
WITH pages AS (
    SELECT DISTINCT event_id, url, fetched_at, content
    FROM page_log
    WHERE handler = 'search' AND NOT contains(url, 'elado')
),
tags AS (
    SELECT fetched_at,
           unnest(regexp_extract_all(coalesce(CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END, ''),
                                     '<a\s[^>]*>')) AS tag
    FROM pages
),
links AS (
    SELECT fetched_at,
           'https://flats.example' || split_part(
               replace(replace(replace(replace(replace(regexp_extract(tag, '\shref="([^"]*)"', 1),
                   '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '?', 1) AS url
    FROM tags
    WHERE regexp_matches(tag, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"') AND regexp_matches(tag, '\shref="')
)
SELECT url, min(fetched_at) AS first_seen
FROM links
WHERE url NOT IN (SELECT url FROM url_registry)
GROUP BY url
