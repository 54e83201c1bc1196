-- Detail pages that cannot be normalised, with the first failing check.
WITH p AS (SELECT DISTINCT event_id, url, content FROM page_log WHERE handler = 'detail'),
t AS (
    SELECT event_id, url, content,
           regexp_extract(content, '<[a-zA-Z][^>]*\sid="listing"[^>]*>') AS tag
    FROM p),
a AS (
    SELECT *, regexp_matches(tag, '\sdata-listing="') AS has_attr,
           replace(replace(replace(replace(replace(
                   regexp_extract(tag, '\sdata-listing="([^"]*)"', 1),
                   '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS j
    FROM t),
r AS (
    SELECT event_id, url,
           CASE WHEN content IS NULL THEN 'no_content'
                WHEN tag = '' OR NOT has_attr THEN 'no_element'
                WHEN coalesce(CASE WHEN json_valid(j) THEN json_type(j) END, '') <> 'OBJECT' THEN 'bad_json'
                WHEN coalesce(CASE WHEN json_valid(j) THEN json_type(j, '$.id') END, '') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_id'
           END AS reason
    FROM a)
SELECT * FROM r WHERE reason IS NOT NULL
