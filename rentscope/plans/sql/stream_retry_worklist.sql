-- The retry worklist over every run: listings with a phone element on some
-- detail-log page, no revealed number and no error image on any page.
WITH pages AS (
    SELECT DISTINCT event_id, url, coalesce(content, '') AS content
    FROM page_log
    WHERE handler = 'detail_log'
),
states AS (
    SELECT CASE WHEN regexp_matches(seg, '^[0-9]+$') THEN TRY_CAST(seg AS BIGINT) END AS id,
           regexp_matches(content, 'class="(?:[^"]*\s)?contact-phone-number(?:\s[^"]*)?"') AS present,
           regexp_extract(content, 'class="(?:[^"]*\s)?contact-phone-number(?:\s[^"]*)?"[^>]*>([^<]*)', 1) AS phone,
           regexp_matches(content, '<img\s[^>]*src="https://flats\.example/images/error-404\.svg"') AS gone
    FROM (SELECT *, regexp_extract(split_part(url, '?', 1), '([^/]*)$', 1) AS seg FROM pages)
)
SELECT id, 'https://flats.example/' || CAST(id AS VARCHAR) AS url
FROM states
WHERE id IS NOT NULL
GROUP BY id
HAVING bool_or(present) AND NOT bool_or(present AND phone <> '%number%') AND NOT bool_or(gone)
