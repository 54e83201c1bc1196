-- Document fields that the property table neither declares nor ignores: top-level
-- fields and fields of object property holding a non-null value, named in
-- snake_case with the three column renames; per field the number of documents
-- and the earliest fetch.
WITH p AS (
    SELECT DISTINCT event_id, fetched_at, content
    FROM page_log WHERE handler = 'detail' AND content IS NOT NULL),
t AS (
    SELECT event_id, fetched_at, regexp_extract(content, '<[a-zA-Z][^>]*\sid="listing"[^>]*>') AS tag
    FROM p),
docs AS (
    SELECT event_id, fetched_at, j
    FROM (SELECT event_id, fetched_at,
                 replace(replace(replace(replace(replace(
                   regexp_extract(tag, '\sdata-listing="([^"]*)"', 1),
                   '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS j
          FROM t)
    WHERE json_valid(j) AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')),
objects AS (
    SELECT event_id, fetched_at, j AS o FROM docs
    UNION ALL
    SELECT event_id, fetched_at, json_extract(j, '$.property') AS o FROM docs WHERE json_type(j, '$.property') = 'OBJECT'
),
fields AS (
    SELECT event_id, fetched_at, e.key AS k
    FROM (SELECT event_id, fetched_at, unnest(map_entries(CAST(o AS MAP(VARCHAR, JSON)))) AS e FROM objects)
    WHERE e.value IS NOT NULL
),
named AS (
    SELECT DISTINCT event_id, fetched_at,
           CASE n WHEN 'type' THEN 'offer_type' WHEN 'seller_id' THEN 'seller_id__id'
                  WHEN 'location_id' THEN 'location_id__id' ELSE n END AS column_name
    FROM (SELECT event_id, fetched_at,
                 lower(regexp_replace(regexp_replace(k, '(.)([A-Z][a-z]+)', '\1_\2', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS n
          FROM fields)
)
SELECT column_name, count(*) AS documents, min(fetched_at) AS first_seen
FROM named
WHERE column_name NOT IN ('property', 'seller', 'labels', 'heating_types', 'prices', 'parking', 'utility_costs', 'contact_phone_numbers')
  AND column_name NOT IN (SELECT column_name FROM column_specs WHERE table_name = 'real_estate')
GROUP BY column_name
