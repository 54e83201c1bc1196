-- Fields of stored sellers that differ from the latest documents.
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
incoming AS (
    SELECT CASE WHEN json_type(j, '$.seller.id') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.seller.id' AS BIGINT) END AS id,
           j ->> '$.seller.name' AS name,
           j ->> '$.seller.websiteUrl' AS website_url,
           j ->> '$.seller.office.name' AS agency,
           CASE WHEN lower(j ->> '$.seller.hideContactForm') IN ('true', '1') THEN 1.0 WHEN lower(j ->> '$.seller.hideContactForm') IN ('false', '0') THEN 0.0 END AS hide_contact_form,
           CASE WHEN lower(j ->> '$.seller.realtorsProhibited') IN ('true', '1') THEN 1.0 WHEN lower(j ->> '$.seller.realtorsProhibited') IN ('false', '0') THEN 0.0 END AS realtors_prohibited
    FROM docs
    WHERE json_type(j, '$.seller') = 'OBJECT' AND json_type(j, '$.seller.id') IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY CASE WHEN json_type(j, '$.seller.id') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.seller.id' AS BIGINT) END
                               ORDER BY fetched_at DESC, event_id DESC) = 1),
pairs AS (
    SELECT s.id, f.field, f.stored_value, f.incoming_value
    FROM seller_store s JOIN incoming i ON i.id = s.id,
    LATERAL (VALUES
        ('name', s.name, i.name),
        ('website_url', s.website_url, i.website_url),
        ('agency', s.agency, i.agency),
        ('hide_contact_form', CAST(s.hide_contact_form AS VARCHAR), CAST(i.hide_contact_form AS VARCHAR)),
        ('realtors_prohibited', CAST(s.realtors_prohibited AS VARCHAR), CAST(i.realtors_prohibited AS VARCHAR))
    ) AS f(field, stored_value, incoming_value))
SELECT * FROM pairs WHERE stored_value IS DISTINCT FROM incoming_value
