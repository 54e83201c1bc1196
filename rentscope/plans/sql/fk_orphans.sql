-- Per declared reference of the normalised tables, the child rows with a
-- non-null reference, those whose value has no parent row, and the number of
-- such distinct values. The tables are the ones the other reference SQL states.
WITH real_estate AS ({{normalise_detail_pages}}),
seller AS ({{sellers}}),
location AS ({{locations}}),
price AS ({{prices}}),
contact AS ({{contacts}}),
label AS ({{label_rows}}),
heating AS ({{heating_rows}}),
parking AS ({{parking_rows}}),
utility_cost AS ({{utility_costs}}),
real_estate_record AS ({{record_result_lists}}),
refs AS (
    SELECT 'real_estate' AS t, 'location_id__id' AS c, CAST(location_id__id AS VARCHAR) AS v FROM real_estate
    UNION ALL SELECT 'real_estate', 'seller_id__id', CAST(seller_id__id AS VARCHAR) FROM real_estate
    UNION ALL SELECT 'price', 'property_id__id', CAST(property_id__id AS VARCHAR) FROM price
    UNION ALL SELECT 'contact', 'property_id__id', CAST(property_id__id AS VARCHAR) FROM contact
    UNION ALL SELECT 'label', 'property_id__id', CAST(property_id__id AS VARCHAR) FROM label
    UNION ALL SELECT 'heating', 'property_id__id', CAST(property_id__id AS VARCHAR) FROM heating
    UNION ALL SELECT 'parking', 'property_id__id', CAST(property_id__id AS VARCHAR) FROM parking
    UNION ALL SELECT 'utility_cost', 'property_id__id', CAST(property_id__id AS VARCHAR) FROM utility_cost
    UNION ALL SELECT 'real_estate_record', 'property_id__id', split_part(property_id__id, '?', 1) FROM real_estate_record
),
keys AS (
    SELECT DISTINCT 'real_estate.id' AS r, CAST(id AS VARCHAR) AS v FROM real_estate
    UNION ALL SELECT DISTINCT 'seller.id', CAST(id AS VARCHAR) FROM seller
    UNION ALL SELECT DISTINCT 'location.id', CAST(id AS VARCHAR) FROM location
),
declared AS (
    SELECT DISTINCT table_name, column_name, refers_to
    FROM column_specs
    WHERE refers_to IS NOT NULL AND role IN ('key', 'fk')
),
marked AS (
    SELECT d.table_name, d.column_name, d.refers_to, x.v,
           x.v NOT IN (SELECT k.v FROM keys k WHERE k.r = d.refers_to) AS orphan
    FROM declared d JOIN refs x ON x.t = d.table_name AND x.c = d.column_name
    WHERE x.v IS NOT NULL
)
SELECT d.table_name, d.column_name, d.refers_to,
       count(m.v) AS child_rows,
       count(m.v) FILTER (WHERE m.orphan) AS orphan_rows,
       count(DISTINCT m.v) FILTER (WHERE m.orphan) AS orphan_keys
FROM declared d LEFT JOIN marked m
  ON m.table_name = d.table_name AND m.column_name = d.column_name AND m.refers_to = d.refers_to
WHERE d.table_name IN ('real_estate', 'price', 'contact', 'label', 'heating', 'parking', 'utility_cost', 'real_estate_record')
GROUP BY d.table_name, d.column_name, d.refers_to
