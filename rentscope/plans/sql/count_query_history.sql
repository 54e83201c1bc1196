-- Found per (query, run) from the run's latest usable answer, with the previous run's value.
WITH a AS (
    SELECT event_id, run_id, fetched_at, string_split(url, '/')[-1] AS query,
           CAST(body ->> '$.found' AS BIGINT) AS found
    FROM count_results
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.found') IN ('BIGINT', 'UBIGINT')),
l AS (
    SELECT query, run_id, found FROM a
    QUALIFY row_number() OVER (PARTITION BY query, run_id ORDER BY fetched_at DESC, event_id DESC) = 1)
SELECT query, run_id, found, lag(found) OVER (PARTITION BY query ORDER BY run_id) AS previous_found
FROM l
