-- Search pages with their number of listing cards; a page without cards is not
-- valid. Content that is not JSON or has no source counts as no cards.
WITH pages AS (
    SELECT DISTINCT event_id, run_id, url, content
    FROM page_log
    WHERE handler = 'search'
),
sources AS (
    SELECT event_id, run_id, url,
           CASE WHEN json_valid(content) THEN json_extract_string(content, '$.source') END AS html
    FROM pages
),
counted AS (
    SELECT event_id, run_id, url,
           CAST(len(list_filter(regexp_extract_all(coalesce(html, ''), '<a\s[^>]*>'),
                                lambda t: regexp_matches(t, '\sclass="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"'))) AS INTEGER) AS cards
    FROM sources
)
SELECT event_id, run_id, url, cards, cards > 0 AS valid FROM counted
