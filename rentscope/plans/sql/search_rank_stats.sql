-- Where each listing ranks in the rental search results of each run: the JSON
-- attribute of every listing card with an integer id and rank is one sighting.
WITH pages AS (
    SELECT DISTINCT event_id, run_id, url, content
    FROM page_log
    WHERE handler = 'search' AND NOT contains(url, 'elado')
),
sources AS (
    SELECT event_id, run_id,
           CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END AS html
    FROM pages
),
tags AS (
    SELECT event_id, run_id, unnest(regexp_extract_all(coalesce(html, ''), '<a\s[^>]*>')) AS tag
    FROM sources
),
cards AS (
    SELECT event_id, run_id,
           replace(replace(replace(replace(replace(
               regexp_extract(tag, '\sdata-listings-page--results-listing-listing-value="([^"]*)"', 1),
               '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS j
    FROM tags
    WHERE regexp_matches(tag, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"')
),
sightings AS (
    SELECT run_id,
           CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.rank') AS BIGINT) END AS rank
    FROM cards
)
SELECT id, run_id, min(rank) AS best_rank, max(rank) AS worst_rank, count(*) AS sightings
FROM sightings
WHERE id IS NOT NULL AND rank IS NOT NULL
GROUP BY id, run_id
