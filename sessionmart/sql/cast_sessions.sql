-- Validity rules for staged session text, restated for the database.
WITH l AS (SELECT DISTINCT * FROM session_extracts),
v AS (
  SELECT l.*,
    regexp_full_match(user_id, '-?[0-9]+') AND length(ltrim(ltrim(user_id, '-'), '0')) <= 10
      AND TRY_CAST(user_id AS BIGINT) BETWEEN -2147483648 AND 2147483647 AS ok_user_id,
    regexp_full_match(id, '-?[0-9]+') AND length(ltrim(ltrim(id, '-'), '0')) <= 10
      AND TRY_CAST(id AS BIGINT) BETWEEN -2147483648 AND 2147483647 AS ok_id,
    lower(trim(active)) IN ('true','t','yes','y','on','1','false','f','no','n','off','0') AS ok_active,
    length(page_name) <= 50 AS ok_page_name,
    regexp_full_match(last_activity_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
      AND TRY_CAST(last_activity_at AS TIMESTAMP) IS NOT NULL AS ok_last_activity_at,
    regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
      AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL AS ok_created_at,
    regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
      AND TRY_CAST(updated_at AS TIMESTAMP) IS NOT NULL AS ok_updated_at
  FROM l
),
c AS (
  SELECT extract_id, line_no, extracted_at, substr(connection_id, 1, 10) AS project,
         CAST(user_id AS BIGINT) AS user_id, CAST(id AS BIGINT) AS id,
         lower(trim(active)) IN ('true','t','yes','y','on','1') AS active, page_name,
         CAST(last_activity_at AS TIMESTAMP) AS last_activity_at,
         CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM v
  WHERE ok_user_id AND ok_id AND ok_active AND ok_page_name
    AND ok_last_activity_at AND ok_created_at AND ok_updated_at
)
SELECT * FROM c
