-- Current rental listings per county and city, with the lower median HUF rent.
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
                               ORDER BY fetched_at DESC, event_id DESC, pos) = 1),
anc AS (
    WITH RECURSIVE walk(id, ancestor_id, depth, ancestor_type, path) AS (
        SELECT id, id, 0, type, [id] FROM loc
        UNION ALL
        SELECT w.id, l.id, w.depth + 1, l.type, list_append(w.path, l.id)
        FROM walk w
        JOIN loc c ON c.id = w.ancestor_id
        JOIN loc l ON l.id = CAST(c.parent_id AS BIGINT)
        WHERE NOT list_contains(w.path, l.id))
    SELECT id, ancestor_id, CAST(depth AS INTEGER) AS depth, ancestor_type FROM walk),
rent AS (
    SELECT CAST(j ->> '$.locationId' AS BIGINT) AS loc_id,
           CAST(list_filter(json_extract(j, '$.prices[*]'), lambda x: json_type(x) = 'OBJECT' AND x ->> '$.currency' = 'HUF')[1] ->> '$.amount' AS BIGINT) AS amount
    FROM latest WHERE j ->> '$.type' = 'RENT'),
j AS (
    SELECT a.ancestor_id AS location_id, r.amount
    FROM rent r JOIN anc a ON a.id = r.loc_id
    WHERE a.ancestor_type IN ('COUNTY', 'CITY'))
SELECT j.location_id, l.type, l.name, count(*) AS listings,
       list_sort(list(j.amount) FILTER (WHERE j.amount IS NOT NULL))[(count(j.amount) + 1) // 2] AS median_rent
FROM j LEFT JOIN loc l ON l.id = j.location_id
GROUP BY j.location_id, l.type, l.name
