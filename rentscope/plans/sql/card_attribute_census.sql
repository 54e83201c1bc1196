-- Attribute labels on rental search cards: per label (trimmed of Unicode white
-- space, case kept) the cards carrying it and its pairs with other than two spans.
WITH pages AS (
    SELECT DISTINCT event_id, url, content
    FROM page_log
    WHERE handler = 'search' AND NOT contains(url, 'elado')
),
anchors AS (
    SELECT event_id,
           regexp_extract_all(coalesce(CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END, ''),
                              '<a\s[^>]*>[\s\S]*?</a>') AS a
    FROM pages
),
cards AS (
    SELECT event_id, i, a[i] AS body
    FROM anchors, LATERAL (SELECT unnest(generate_series(1, len(a))) AS i)
    WHERE regexp_matches(regexp_extract(a[i], '^<a\s[^>]*>'), '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"')
),
pairs AS (
    SELECT event_id, i,
           list_transform(
               regexp_extract_all(
                   regexp_extract(regexp_extract(body, '<div\s[^>]*class="d-flex flex-column justify-content-between h-100"[^>]*>([\s\S]*)$', 1),
                                  '<div\s[^>]*class="(?:[^"]*\s)?justify-content-start(?:\s[^"]*)?"[^>]*>([\s\S]*)$', 1),
                   '<div\s[^>]*class="(?:[^"]*\s)?d-flex(?:\s[^"]*)?"[^>]*>((?:<span[^>]*>[^<]*</span>)*)</div>', 1),
               lambda p: regexp_extract_all(p, '<span[^>]*>([^<]*)</span>', 1)) AS ps
    FROM cards
),
labelled AS (
    SELECT event_id, i,
           regexp_replace(p[1], '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS label,
           len(p) <> 2 AS bad
    FROM (SELECT event_id, i, unnest(ps) AS p FROM pairs)
    WHERE len(p) >= 1
)
SELECT label, count(DISTINCT (event_id, i)) AS cards, CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS bad_pairs
FROM labelled
GROUP BY label
