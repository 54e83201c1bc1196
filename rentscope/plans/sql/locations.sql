-- Location per id from the latest page whose hierarchy holds it.
WITH p AS (
    SELECT DISTINCT event_id, run_id, url, fetched_at, content
    FROM page_log WHERE handler = 'detail' AND content IS NOT NULL),
t AS (
    SELECT event_id, run_id, fetched_at,
           regexp_extract(content, '<[a-zA-Z][^>]*\sid="listing"[^>]*>') AS tag
    FROM p),
h AS (
    SELECT event_id, fetched_at,
           replace(replace(replace(replace(replace(
                   regexp_extract(tag, '\sdata-location-hierarchy="([^"]*)"', 1),
                   '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS hj
    FROM t),
e AS (
    SELECT event_id, fetched_at, unnest(arr) AS el, generate_subscripts(arr, 1) AS pos
    FROM (SELECT *, json_extract(hj, '$.locations[*]') AS arr
          FROM h WHERE json_valid(hj) AND json_type(hj) = 'OBJECT')),
loc AS (
    SELECT CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(el ->> '$.id' AS BIGINT) END AS id,
           el ->> '$.type' AS type, el ->> '$.name' AS name, el ->> '$.namePostfix' AS name_postfix,
           el ->> '$.slug' AS slug, el ->> '$.coordinates' AS coordinates, el ->> '$.bounds' AS bounds,
           el ->> '$.urlPart' AS url_part,
           CASE WHEN lower(el ->> '$.parentId') = 'true' THEN 1.0 WHEN lower(el ->> '$.parentId') = 'false' THEN 0.0 ELSE TRY_CAST(el ->> '$.parentId' AS DOUBLE) END AS parent_id,
           CASE WHEN lower(el ->> '$.isOfficeBuilding') = 'true' THEN 1.0 WHEN lower(el ->> '$.isOfficeBuilding') = 'false' THEN 0.0 ELSE TRY_CAST(el ->> '$.isOfficeBuilding' AS DOUBLE) END AS is_office_building,
           CASE WHEN lower(el ->> '$.usableInAd') = 'true' THEN 1.0 WHEN lower(el ->> '$.usableInAd') = 'false' THEN 0.0 ELSE TRY_CAST(el ->> '$.usableInAd' AS DOUBLE) END AS usable_in_ad,
           el ->> '$.polygon' AS polygon, el ->> '$.inflectionFrom' AS inflection_from,
           el ->> '$.inflectionAt' AS inflection_at, el ->> '$.zipCode' AS zip_code
    FROM e
    WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.id') IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(el ->> '$.id' AS BIGINT) END
                               ORDER BY fetched_at DESC, event_id DESC, pos) = 1)
SELECT * FROM loc
