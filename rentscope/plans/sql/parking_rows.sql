-- Parking offer per listing from its latest document holding one.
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
      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT'))
SELECT doc_id AS property_id__id,
       j ->> '$.parking.type' AS type,
       j ->> '$.parking.condition' AS condition,
       j ->> '$.parking.price.currency' AS currency,
       TRY_CAST(j ->> '$.parking.price.amount' AS DOUBLE) AS amount,
       TRY_CAST(j ->> '$.parking.price.interval.y' AS DOUBLE) AS interval_y,
       TRY_CAST(j ->> '$.parking.price.interval.m' AS DOUBLE) AS interval_m,
       TRY_CAST(j ->> '$.parking.price.interval.d' AS DOUBLE) AS interval_d
FROM docs
WHERE json_type(j, '$.parking') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, event_id DESC) = 1
