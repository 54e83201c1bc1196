-- Keys of the seller link maps on detail-log pages: the first word, lower-cased,
-- of every anchor whose text contains 'sszes hird'; pages per key.
WITH pages AS (
    SELECT DISTINCT event_id, content
    FROM page_log
    WHERE handler = 'detail_log' AND content IS NOT NULL
),
anchors AS (
    SELECT event_id, unnest(regexp_extract_all(content, '<a(?:\s[^>]*)?>([^<]*)</a>', 1)) AS text
    FROM pages
)
SELECT lower(regexp_extract(text, '^[\s\pZ]*([^\s\pZ]+)', 1)) AS link_key,
       count(DISTINCT event_id) AS pages
FROM anchors
WHERE contains(text, 'sszes hird')
GROUP BY 1
