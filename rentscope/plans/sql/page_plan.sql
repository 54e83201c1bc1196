-- Result pages 1 .. ceil(found / 20) per query from its latest usable count answer.
WITH a AS (
    SELECT event_id, fetched_at, string_split(url, '/')[-1] AS query,
           CAST(body ->> '$.found' AS BIGINT) AS found
    FROM count_results
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.found') IN ('BIGINT', 'UBIGINT')),
l AS (
    SELECT query, found FROM a
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, event_id DESC) = 1)
SELECT query, CAST(page AS INTEGER) AS page,
       'https://flats.example/lista/' || query || '?page=' || page AS url
FROM l, unnest(range(1, CAST(ceil(found / 20.0) AS BIGINT) + 1)) AS t(page)
