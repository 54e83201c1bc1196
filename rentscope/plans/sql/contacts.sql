-- Contact rows (listing, phone number) over all documents.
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
    FROM (SELECT *, json_extract(j, '$.contactPhoneNumbers.numbers[*]') AS arr FROM docs))
SELECT DISTINCT doc_id AS property_id__id, el ->> '$' AS phone_number
FROM e
WHERE json_type(el) <> 'NULL'
