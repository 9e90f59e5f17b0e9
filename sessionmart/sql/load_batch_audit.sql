-- Per staged batch: size, redelivery, acceptance, and sessions inserted or updated in order.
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
cs AS (
  SELECT extract_id, line_no, extracted_at, substr(connection_id, 1, 10) AS project,
         CAST(user_id AS BIGINT) AS user_id, CAST(id AS BIGINT) AS id,
         lower(trim(active)) IN ('true','t','yes','y','on','1') AS active, page_name,
         CAST(last_activity_at AS TIMESTAMP) AS last_activity_at,
         CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM sl WHERE user_id IS NOT NULL AND (regexp_full_match(user_id, '-?[0-9]+') AND length(ltrim(ltrim(user_id, '-'), '0')) <= 10 AND TRY_CAST(user_id AS BIGINT) BETWEEN -2147483648 AND 2147483647) AND id IS NOT NULL AND (regexp_full_match(id, '-?[0-9]+') AND length(ltrim(ltrim(id, '-'), '0')) <= 10 AND TRY_CAST(id AS BIGINT) BETWEEN -2147483648 AND 2147483647) AND active IS NOT NULL AND (lower(trim(active)) IN ('true','t','yes','y','on','1','false','f','no','n','off','0')) AND page_name IS NOT NULL AND (length(page_name) <= 50) AND last_activity_at IS NOT NULL AND (regexp_full_match(last_activity_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') AND TRY_CAST(last_activity_at AS TIMESTAMP) IS NOT NULL) AND created_at IS NOT NULL AND (regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL) AND updated_at IS NOT NULL AND (regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') AND TRY_CAST(updated_at AS TIMESTAMP) IS NOT NULL) AND extract_id NOT IN (SELECT extract_id FROM refused)
),
ws AS (
  SELECT * FROM (
    SELECT cs.*, row_number() OVER (PARTITION BY project, user_id, id
                                    ORDER BY extracted_at DESC, extract_id DESC, line_no DESC) AS rn
    FROM cs) WHERE rn = 1
),
final_sessions AS (
  SELECT project, user_id, id, active, page_name, last_activity_at, created_at, updated_at FROM ws
  UNION ALL
  SELECT s.project, s.user_id, s.id, s.active, s.page_name, s.last_activity_at, s.created_at, s.updated_at
  FROM user_sessions s
  WHERE NOT EXISTS (SELECT 1 FROM ws WHERE ws.project = s.project AND ws.user_id = s.user_id AND ws.id = s.id)
),
info AS (
  SELECT extract_id, min(connection_id) AS connection_id, min(extracted_at) AS extracted_at FROM (
    SELECT extract_id, connection_id, extracted_at FROM session_extracts
    UNION ALL SELECT extract_id, connection_id, extracted_at FROM event_extracts) GROUP BY extract_id
),
srows AS (SELECT extract_id, count(*) AS n FROM sl GROUP BY extract_id),
erows AS (SELECT extract_id, count(*) AS n FROM el GROUP BY extract_id),
copies AS (
  SELECT extract_id, max(c) > 1 AS redelivered FROM (
    SELECT extract_id, line_no, count(*) AS c FROM session_extracts GROUP BY extract_id, line_no
    UNION ALL
    SELECT extract_id, line_no, count(*) FROM event_extracts GROUP BY extract_id, line_no)
  GROUP BY extract_id
),
keys AS (SELECT DISTINCT extract_id, extracted_at, project, user_id, id FROM cs),
firsts AS (
  SELECT * FROM (
    SELECT keys.*, row_number() OVER (PARTITION BY project, user_id, id
                                      ORDER BY extracted_at, extract_id) AS rn
    FROM keys) WHERE rn = 1
),
inserted AS (
  SELECT f.extract_id, count(*) AS n FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM user_sessions s
                    WHERE s.project = f.project AND s.user_id = f.user_id AND s.id = f.id)
  GROUP BY f.extract_id
),
touched AS (SELECT extract_id, count(*) AS n FROM keys GROUP BY extract_id)
SELECT i.extract_id, i.connection_id, substr(i.connection_id, 1, 10) AS project, i.extracted_at,
       coalesce(srows.n, 0) AS session_rows, coalesce(erows.n, 0) AS event_rows,
       coalesce(copies.redelivered, false) AS redelivered,
       i.extract_id NOT IN (SELECT extract_id FROM refused) AS accepted,
       coalesce(inserted.n, 0) AS inserted_sessions,
       coalesce(touched.n, 0) - coalesce(inserted.n, 0) AS updated_sessions
FROM info i
LEFT JOIN srows USING (extract_id) LEFT JOIN erows USING (extract_id)
LEFT JOIN copies USING (extract_id) LEFT JOIN inserted USING (extract_id)
LEFT JOIN touched USING (extract_id)
