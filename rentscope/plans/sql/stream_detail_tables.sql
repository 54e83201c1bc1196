-- Every property id with the HUF amount of its price table row: per (listing,
-- currency) the latest document holding that currency, first element within it.
WITH p AS (
    SELECT DISTINCT event_id, fetched_at, content
    FROM page_log WHERE handler = 'detail' AND content IS NOT NULL),
t AS (
    SELECT event_id, fetched_at, regexp_extract(content, '<[a-zA-Z][^>]*\sid="listing"[^>]*>') AS tag
    FROM p),
docs AS (
    SELECT event_id, fetched_at, j, CAST(j ->> '$.id' AS BIGINT) AS doc_id
    FROM (SELECT event_id, fetched_at,
                 replace(replace(replace(replace(replace(
                   regexp_extract(tag, '\sdata-listing="([^"]*)"', 1),
                   '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS j
          FROM t)
    WHERE json_valid(j) AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')),
e AS (
    SELECT event_id, fetched_at, doc_id, unnest(arr) AS el, generate_subscripts(arr, 1) AS pos
    FROM (SELECT *, json_extract(j, '$.prices[*]') AS arr FROM docs)),
huf AS (
    SELECT doc_id,
           CASE WHEN json_type(el, '$.amount') IN ('BIGINT', 'UBIGINT') THEN CAST(el ->> '$.amount' AS BIGINT) END AS amount
    FROM e
    WHERE json_type(el) = 'OBJECT' AND el ->> '$.currency' = 'HUF'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, event_id DESC, pos) = 1)
SELECT i.doc_id AS id, h.amount
FROM (SELECT DISTINCT doc_id FROM docs) i LEFT JOIN huf h ON h.doc_id = i.doc_id
