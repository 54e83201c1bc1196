-- HUF price per listing and run with the previous run's price.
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
per_run AS (
    SELECT doc_id, run_id, CAST(list_filter(json_extract(j, '$.prices[*]'), lambda x: json_type(x) = 'OBJECT' AND x ->> '$.currency' = 'HUF')[1] ->> '$.amount' AS BIGINT) AS amount
    FROM docs
    QUALIFY row_number() OVER (PARTITION BY doc_id, run_id ORDER BY fetched_at DESC, event_id DESC) = 1),
h AS (
    SELECT doc_id AS id, run_id, amount,
           lag(amount) OVER (PARTITION BY doc_id ORDER BY run_id) AS previous_amount
    FROM per_run WHERE amount IS NOT NULL)
SELECT *, coalesce(previous_amount IS NOT NULL AND previous_amount <> amount, false) AS changed FROM h
