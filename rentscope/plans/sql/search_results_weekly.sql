-- The fourteen-column search table of the rental search pages of the last
-- finished run. Per listing card, fields merge with later ones winning on equal
-- names, present nulls too: page_no, price, loc; then the attribute pairs; then
-- the seller object of the card's JSON attribute; then its other fields. Names
-- are lower-cased and folded to ASCII; websiteurl becomes vendor_url. Cards with
-- an attribute pair of other than two spans are left out.
WITH last_run AS (
    SELECT max(run_id) AS run_id FROM crawl_runs WHERE status <> 'running'
),
pages AS (
    SELECT DISTINCT p.event_id, p.url, p.fetched_at, p.content
    FROM page_log p JOIN last_run r ON p.run_id = r.run_id
    WHERE p.handler = 'search' AND NOT contains(p.url, 'elado')
),
anchors AS (
    SELECT event_id, url, fetched_at,
           regexp_extract_all(coalesce(CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END, ''),
                              '<a\s[^>]*>[\s\S]*?</a>') AS a
    FROM pages
),
cards AS (
    SELECT event_id, url, fetched_at, i, a[i] AS body, regexp_extract(a[i], '^<a\s[^>]*>') AS tag
    FROM anchors, LATERAL (SELECT unnest(generate_series(1, len(a))) AS i)
    WHERE regexp_matches(regexp_extract(a[i], '^<a\s[^>]*>'), '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"')
),
parsed AS (
    SELECT event_id, i, url, fetched_at, body,
           replace(replace(replace(replace(replace(
               regexp_extract(tag, '\sdata-listings-page--results-listing-listing-value="([^"]*)"', 1),
               '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS j,
           regexp_matches(tag, '\sdata-listings-page--results-listing-listing-value="') AS has_json,
           list_transform(
               regexp_extract_all(
                   regexp_extract(regexp_extract(body, '<div\s[^>]*class="d-flex flex-column justify-content-between h-100"[^>]*>([\s\S]*)$', 1),
                                  '<div\s[^>]*class="(?:[^"]*\s)?justify-content-start(?:\s[^"]*)?"[^>]*>([\s\S]*)$', 1),
                   '<div\s[^>]*class="(?:[^"]*\s)?d-flex(?:\s[^"]*)?"[^>]*>((?:<span[^>]*>[^<]*</span>)*)</div>', 1),
               lambda p: regexp_extract_all(p, '<span[^>]*>([^<]*)</span>', 1)) AS pairs
    FROM cards
),
good AS (
    SELECT * FROM parsed
    WHERE len(list_filter(pairs, lambda p: len(p) <> 2)) = 0
      AND (NOT has_json OR (json_valid(j) AND json_type(j) = 'OBJECT'))
),
entries AS (
    SELECT event_id, i, 1 AS prio, 1 AS pos, 'page_no' AS k,
           regexp_extract(url, '([^=]*)$', 1) AS v FROM good
    UNION ALL
    SELECT event_id, i, 1, 2, 'price',
           coalesce(list_filter(list_transform(string_split_regex(body, '<[^>]*>'),
                                               lambda t: replace(replace(t, '&nbsp;', chr(160)), '&amp;', '&')),
                                lambda t: regexp_matches(t, '[\s\pZ\x{85}]+Ft/hó'))[1], '') FROM good
    UNION ALL
    SELECT event_id, i, 1, 3, 'loc',
           CASE WHEN regexp_matches(body, '<span\s[^>]*class="d-block fw-500 fs-7 text-onyx font-family-secondary"')
                THEN regexp_extract(body, '<span\s[^>]*class="d-block fw-500 fs-7 text-onyx font-family-secondary"[^>]*>([^<]*)', 1)
                WHEN regexp_matches(body, '<span\s[^>]*class="d-block fs-7 text-gray-900"')
                THEN regexp_extract(body, '<span\s[^>]*class="d-block fs-7 text-gray-900"[^>]*>([^<]*)', 1)
                ELSE '' END FROM good
    UNION ALL
    SELECT event_id, i, 2, n, pairs[n][1], pairs[n][2]
    FROM good, LATERAL (SELECT unnest(generate_series(1, len(pairs))) AS n)
    UNION ALL
    SELECT event_id, i, 3, n, e.key, CASE WHEN json_type(e.value) = 'VARCHAR' THEN json_extract_string(e.value, '$') ELSE CAST(e.value AS VARCHAR) END
    FROM (SELECT event_id, i, unnest(map_entries(CAST(json_extract(j, '$.seller') AS MAP(VARCHAR, JSON)))) AS e,
                 unnest(generate_series(1, len(map_entries(CAST(json_extract(j, '$.seller') AS MAP(VARCHAR, JSON)))))) AS n
          FROM good WHERE has_json AND json_type(j, '$.seller') = 'OBJECT')
    UNION ALL
    SELECT event_id, i, 4, n, e.key, CASE WHEN json_type(e.value) = 'VARCHAR' THEN json_extract_string(e.value, '$') ELSE CAST(e.value AS VARCHAR) END
    FROM (SELECT event_id, i, unnest(map_entries(CAST(CAST(j AS JSON) AS MAP(VARCHAR, JSON)))) AS e,
                 unnest(generate_series(1, len(map_entries(CAST(CAST(j AS JSON) AS MAP(VARCHAR, JSON)))))) AS n
          FROM good WHERE has_json)
    WHERE e.key <> 'seller'
),
named AS (
    SELECT event_id, i, prio, pos, v,
           CASE WHEN f = 'websiteurl' THEN 'vendor_url' ELSE f END AS name
    FROM (SELECT *, translate(lower(k), 'áàâäãåéèêëíìîïóòôöõőúùûüűýÿçñ', 'aaaaaaeeeeiiiiooooooouuuuuyycn') AS f FROM entries)
),
picked AS (
    SELECT event_id, i, name, v FROM named
    QUALIFY row_number() OVER (PARTITION BY event_id, i, name ORDER BY prio DESC, pos DESC) = 1
),
wide AS (
    SELECT event_id, i,
           max(v) FILTER (WHERE name = 'id') AS id, max(v) FILTER (WHERE name = 'page_no') AS page_no,
           max(v) FILTER (WHERE name = 'price') AS price, max(v) FILTER (WHERE name = 'loc') AS loc,
           max(v) FILTER (WHERE name = 'alapterulet') AS alapterulet, max(v) FILTER (WHERE name = 'szobak') AS szobak,
           max(v) FILTER (WHERE name = 'rank') AS rank, max(v) FILTER (WHERE name = 'clusterid') AS clusterid,
           max(v) FILTER (WHERE name = 'city') AS city, max(v) FILTER (WHERE name = 'erkely') AS erkely,
           max(v) FILTER (WHERE name = 'telekterulet') AS telekterulet, max(v) FILTER (WHERE name = 'vendor_url') AS vendor_url
    FROM picked
    GROUP BY event_id, i
)
SELECT TRY_CAST(regexp_replace(w.id, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS BIGINT) AS id,
       coalesce(TRY_CAST(regexp_replace(w.page_no, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS INTEGER), 1) AS page_no,
       c.fetched_at AS collected,
       strftime(CAST(date_trunc('week', c.fetched_at) AS DATE), '%Y-%m-%d') AS collection_week,
       w.price, w.loc, w.alapterulet, w.szobak,
       TRY_CAST(regexp_replace(w.rank, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS BIGINT) AS rank,
       TRY_CAST(regexp_replace(w.clusterid, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS BIGINT) AS clusterid,
       w.city, w.erkely, w.telekterulet, w.vendor_url
FROM wide w JOIN good c ON c.event_id = w.event_id AND c.i = w.i
