-- The property table's ids after every detail page was ingested: per listing id
-- the latest valid document by (fetched_at, event_id).
WITH p AS (
    SELECT DISTINCT event_id, fetched_at, content
    FROM page_log WHERE handler = 'detail' AND content IS NOT NULL),
t AS (
    SELECT event_id, fetched_at, regexp_extract(content, '<[a-zA-Z][^>]*\sid="listing"[^>]*>') AS tag
    FROM p),
docs AS (
    SELECT event_id, fetched_at, CAST(j ->> '$.id' AS BIGINT) AS doc_id
    FROM (SELECT event_id, fetched_at,
                 replace(replace(replace(replace(replace(
                   regexp_extract(tag, '\sdata-listing="([^"]*)"', 1),
                   '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS j
          FROM t)
    WHERE json_valid(j) AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT'))
SELECT doc_id AS id, event_id, fetched_at
FROM docs
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, event_id DESC) = 1
