-- Refusing reasons per staged batch, with the number of distinct lines causing each.
WITH sl AS (SELECT DISTINCT * FROM session_extracts),
el AS (SELECT DISTINCT * FROM event_extracts),
-- Lines with a missing or unfit field.
bad_lines AS (
  SELECT 'sessions' AS entity, extract_id, line_no, user_id IS NULL OR id IS NULL OR active IS NULL OR page_name IS NULL OR last_activity_at IS NULL OR created_at IS NULL OR updated_at IS NULL AS has_null,
         (user_id IS NOT NULL AND NOT (regexp_full_match(user_id, '-?[0-9]+') AND length(ltrim(ltrim(user_id, '-'), '0')) <= 10 AND TRY_CAST(user_id AS BIGINT) BETWEEN -2147483648 AND 2147483647)) OR (id IS NOT NULL AND NOT (regexp_full_match(id, '-?[0-9]+') AND length(ltrim(ltrim(id, '-'), '0')) <= 10 AND TRY_CAST(id AS BIGINT) BETWEEN -2147483648 AND 2147483647)) OR (active IS NOT NULL AND NOT (lower(trim(active)) IN ('true','t','yes','y','on','1','false','f','no','n','off','0'))) OR (page_name IS NOT NULL AND NOT (length(page_name) <= 50)) OR (last_activity_at IS NOT NULL AND NOT (regexp_full_match(last_activity_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') AND TRY_CAST(last_activity_at AS TIMESTAMP) IS NOT NULL)) OR (created_at IS NOT NULL AND NOT (regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL)) OR (updated_at IS NOT NULL AND NOT (regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') AND TRY_CAST(updated_at AS TIMESTAMP) IS NOT NULL)) AS has_bad FROM sl
  UNION ALL
  SELECT 'events', extract_id, line_no, user_id IS NULL OR id IS NULL OR event_name IS NULL OR page_id IS NULL OR created_at IS NULL,
         (user_id IS NOT NULL AND NOT (regexp_full_match(user_id, '-?[0-9]+') AND length(ltrim(ltrim(user_id, '-'), '0')) <= 10 AND TRY_CAST(user_id AS BIGINT) BETWEEN -2147483648 AND 2147483647)) OR (id IS NOT NULL AND NOT (regexp_full_match(id, '-?[0-9]+') AND length(ltrim(ltrim(id, '-'), '0')) <= 10 AND TRY_CAST(id AS BIGINT) BETWEEN -2147483648 AND 2147483647)) OR (event_name IS NOT NULL AND NOT (length(event_name) <= 50)) OR (page_id IS NOT NULL AND NOT (regexp_full_match(page_id, '-?[0-9]+') AND length(ltrim(ltrim(page_id, '-'), '0')) <= 10 AND TRY_CAST(page_id AS BIGINT) BETWEEN -2147483648 AND 2147483647)) OR (created_at IS NOT NULL AND NOT (regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL)) FROM el
),
keyed AS (
  SELECT 'sessions' AS entity, extract_id, line_no, CAST(user_id AS BIGINT) AS uid, CAST(id AS BIGINT) AS kid
  FROM sl WHERE (regexp_full_match(user_id, '-?[0-9]+') AND length(ltrim(ltrim(user_id, '-'), '0')) <= 10 AND TRY_CAST(user_id AS BIGINT) BETWEEN -2147483648 AND 2147483647) AND (regexp_full_match(id, '-?[0-9]+') AND length(ltrim(ltrim(id, '-'), '0')) <= 10 AND TRY_CAST(id AS BIGINT) BETWEEN -2147483648 AND 2147483647)
  UNION ALL
  SELECT 'events', extract_id, line_no, CAST(user_id AS BIGINT), CAST(id AS BIGINT)
  FROM el WHERE (regexp_full_match(user_id, '-?[0-9]+') AND length(ltrim(ltrim(user_id, '-'), '0')) <= 10 AND TRY_CAST(user_id AS BIGINT) BETWEEN -2147483648 AND 2147483647) AND (regexp_full_match(id, '-?[0-9]+') AND length(ltrim(ltrim(id, '-'), '0')) <= 10 AND TRY_CAST(id AS BIGINT) BETWEEN -2147483648 AND 2147483647)
),
repeated AS (
  SELECT k.entity, k.extract_id, k.line_no FROM keyed k
  JOIN (SELECT entity, extract_id, uid, kid FROM keyed GROUP BY ALL HAVING count(*) > 1) d
    USING (entity, extract_id, uid, kid)
),
orphans AS (
  SELECT 'events' AS entity, extract_id, line_no FROM el
  WHERE (regexp_full_match(page_id, '-?[0-9]+') AND length(ltrim(ltrim(page_id, '-'), '0')) <= 10 AND TRY_CAST(page_id AS BIGINT) BETWEEN -2147483648 AND 2147483647) AND NOT EXISTS (SELECT 1 FROM site_pages p WHERE p.id = CAST(el.page_id AS BIGINT))
),
offending AS (
  SELECT extract_id, entity, line_no, 'null_field' AS reason FROM bad_lines WHERE has_null
  UNION SELECT extract_id, entity, line_no, 'bad_value' FROM bad_lines WHERE has_bad
  UNION SELECT extract_id, entity, line_no, 'repeated_key' FROM repeated
  UNION SELECT extract_id, entity, line_no, 'unknown_page' FROM orphans
),
refused AS (SELECT DISTINCT extract_id FROM offending),
info AS (
  SELECT extract_id, min(connection_id) AS connection_id, min(extracted_at) AS extracted_at FROM (
    SELECT extract_id, connection_id, extracted_at FROM session_extracts
    UNION ALL SELECT extract_id, connection_id, extracted_at FROM event_extracts) GROUP BY extract_id
)
SELECT o.extract_id, i.connection_id, i.extracted_at, o.reason, count(*) AS offending_rows
FROM offending o JOIN info i USING (extract_id)
GROUP BY o.extract_id, i.connection_id, i.extracted_at, o.reason
