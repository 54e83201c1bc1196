-- Clusters held by at least two current listings.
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
latest AS (
    SELECT * FROM docs
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, event_id DESC) = 1)
SELECT CAST(j ->> '$.clusterId' AS BIGINT) AS cluster_id, count(DISTINCT doc_id) AS listings,
       count(DISTINCT CAST(j ->> '$.sellerId' AS BIGINT)) AS sellers, min(doc_id) AS min_id
FROM latest
WHERE j ->> '$.clusterId' IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT doc_id) >= 2
