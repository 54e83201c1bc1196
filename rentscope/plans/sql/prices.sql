-- Price rows of every listing document; per (listing, currency) the latest event wins,
-- the first element within one document.
WITH p AS (
    SELECT DISTINCT event_id, run_id, url, fetched_at, content
    FROM page_log WHERE handler = 'detail' AND content IS NOT NULL),
t AS (
    SELECT event_id, run_id, fetched_at,
           regexp_extract(content, '<[a-zA-Z][^>]*\sid="listing"[^>]*>') AS tag
    FROM p),
docs AS (
    SELECT event_id, run_id, fetched_at, j, CAST(j ->> '$.id' AS BIGINT) AS doc_id
    FROM (SELECT event_id, run_id, fetched_at,
                 replace(replace(replace(replace(replace(
                   regexp_extract(tag, '\sdata-listing="([^"]*)"', 1),
                   '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS j
          FROM t)
    WHERE json_valid(j) AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')),
e AS (
    SELECT event_id, fetched_at, doc_id, unnest(arr) AS el, generate_subscripts(arr, 1) AS pos
    FROM (SELECT *, json_extract(j, '$.prices[*]') AS arr FROM docs))
SELECT doc_id AS property_id__id, el ->> '$.currency' AS currency,
       CASE WHEN json_type(el, '$.amount') IN ('BIGINT', 'UBIGINT') THEN CAST(el ->> '$.amount' AS BIGINT) END AS amount,
       TRY_CAST(el ->> '$.interval.y' AS DOUBLE) AS interval_y,
       TRY_CAST(el ->> '$.interval.m' AS DOUBLE) AS interval_m,
       TRY_CAST(el ->> '$.interval.d' AS DOUBLE) AS interval_d
FROM e
WHERE json_type(el) = 'OBJECT' AND el ->> '$.currency' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id, el ->> '$.currency'
                           ORDER BY fetched_at DESC, event_id DESC, pos) = 1
