-- Rent per square metre per location over current rental documents.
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
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, event_id DESC) = 1),
r AS (
    SELECT CAST(j ->> '$.locationId' AS BIGINT) AS location_id,
           CAST(list_filter(json_extract(j, '$.prices[*]'), lambda x: json_type(x) <> 'NULL')[1] ->> '$.amount' AS BIGINT) / TRY_CAST(j ->> '$.property.areaSize' AS DOUBLE) AS r
    FROM latest
    WHERE j ->> '$.type' = 'RENT' AND TRY_CAST(j ->> '$.property.areaSize' AS DOUBLE) > 0 AND list_filter(json_extract(j, '$.prices[*]'), lambda x: json_type(x) <> 'NULL')[1] ->> '$.currency' = 'HUF')
SELECT location_id, count(*) AS listings, avg(r) AS mean_rent_per_m2,
       min(r) AS min_rent_per_m2, max(r) AS max_rent_per_m2
FROM r GROUP BY location_id
