-- What the detail pages of the latest run do to each upserted table: the table
-- built from the run's own pages is set against the table built from the
-- earlier runs' pages. Keys the earlier table lacks are inserted; the others are
-- unchanged when the whole row is not distinct from the earlier row, else
-- changed. Each table is stated by its own reference SQL over a page log cut at
-- the run (a CTE named page_log is read before the view of that name).
WITH
before_real_estate AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{normalise_detail_pages}}
    )
),
run_real_estate AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{normalise_detail_pages}}
    )
),
before_seller AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{sellers}}
    )
),
run_seller AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{sellers}}
    )
),
before_location AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{locations}}
    )
),
run_location AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{locations}}
    )
),
before_contact AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{contacts}}
    )
),
run_contact AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{contacts}}
    )
),
before_price AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{prices}}
    )
),
run_price AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{prices}}
    )
),
before_utility_cost AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{utility_costs}}
    )
),
run_utility_cost AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{utility_costs}}
    )
),
before_heating AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{heating_rows}}
    )
),
run_heating AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{heating_rows}}
    )
),
before_parking AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{parking_rows}}
    )
),
run_parking AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{parking_rows}}
    )
),
before_label AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id < (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{label_rows}}
    )
),
run_label AS (
    WITH page_log AS (SELECT * FROM main.page_log WHERE run_id = (SELECT max(run_id) FROM main.crawl_runs))
    SELECT * FROM (
{{label_rows}}
    )
)
SELECT 'real_estate' AS table_name,
       count(*) FILTER (WHERE b.id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_real_estate r LEFT JOIN before_real_estate b ON b.id = r.id
UNION ALL
SELECT 'seller' AS table_name,
       count(*) FILTER (WHERE b.id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_seller r LEFT JOIN before_seller b ON b.id = r.id
UNION ALL
SELECT 'location' AS table_name,
       count(*) FILTER (WHERE b.id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_location r LEFT JOIN before_location b ON b.id = r.id
UNION ALL
SELECT 'contact' AS table_name,
       count(*) FILTER (WHERE b.property_id__id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_contact r LEFT JOIN before_contact b ON b.property_id__id = r.property_id__id AND b.phone_number = r.phone_number
UNION ALL
SELECT 'price' AS table_name,
       count(*) FILTER (WHERE b.property_id__id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_price r LEFT JOIN before_price b ON b.property_id__id = r.property_id__id AND b.currency = r.currency
UNION ALL
SELECT 'utility_cost' AS table_name,
       count(*) FILTER (WHERE b.property_id__id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_utility_cost r LEFT JOIN before_utility_cost b ON b.property_id__id = r.property_id__id
UNION ALL
SELECT 'heating' AS table_name,
       count(*) FILTER (WHERE b.property_id__id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_heating r LEFT JOIN before_heating b ON b.property_id__id = r.property_id__id AND b.heating_type = r.heating_type
UNION ALL
SELECT 'parking' AS table_name,
       count(*) FILTER (WHERE b.property_id__id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_parking r LEFT JOIN before_parking b ON b.property_id__id = r.property_id__id
UNION ALL
SELECT 'label' AS table_name,
       count(*) FILTER (WHERE b.property_id__id IS NULL) AS inserted,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS DISTINCT FROM b) AS changed,
       count(*) FILTER (WHERE b.property_id__id IS NOT NULL AND r IS NOT DISTINCT FROM b) AS unchanged
FROM run_label r LEFT JOIN before_label b ON b.property_id__id = r.property_id__id AND b.label = r.label
