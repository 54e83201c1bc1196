-- Detail links of result-list pages: every anchor whose href is '/' then a digit,
-- in document order; the listing reference is the href without its first
-- character, query included. Attribute entities are decoded as a browser would.
WITH pages AS (
    SELECT DISTINCT event_id, content
    FROM page_log
    WHERE handler = 'result_list' AND content IS NOT NULL
),
anchors AS (
    SELECT event_id,
           regexp_extract_all(content, '<a\s[^>]*?href="([^"]*)"', 1) AS hrefs
    FROM pages
),
numbered AS (
    SELECT event_id, hrefs, unnest(generate_series(1, len(hrefs))) AS i
    FROM anchors
    WHERE len(hrefs) > 0
),
decoded AS (
    SELECT event_id, i,
           replace(replace(replace(replace(replace(hrefs[i], '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS href
    FROM numbered
),
links AS (
    SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY i) AS link_no, href
    FROM decoded
    WHERE regexp_matches(href, '^/[0-9]')
)
SELECT event_id,
       CAST(link_no AS INTEGER) AS link_no,
       substr(href, 2) AS listing_ref,
       'https://flats.example/' || substr(href, 2) AS url
FROM links
