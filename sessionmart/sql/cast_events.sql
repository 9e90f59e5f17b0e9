-- Validity rules for staged event text, restated for the database.
WITH l AS (SELECT DISTINCT * FROM event_extracts),
v AS (
  SELECT l.*,
    regexp_full_match(user_id, '-?[0-9]+') AND length(ltrim(ltrim(user_id, '-'), '0')) <= 10
      AND TRY_CAST(user_id AS BIGINT) BETWEEN -2147483648 AND 2147483647 AS ok_user_id,
    regexp_full_match(id, '-?[0-9]+') AND length(ltrim(ltrim(id, '-'), '0')) <= 10
      AND TRY_CAST(id AS BIGINT) BETWEEN -2147483648 AND 2147483647 AS ok_id,
    length(event_name) <= 50 AS ok_event_name,
    regexp_full_match(page_id, '-?[0-9]+') AND length(ltrim(ltrim(page_id, '-'), '0')) <= 10
      AND TRY_CAST(page_id AS BIGINT) BETWEEN -2147483648 AND 2147483647 AS ok_page_id,
    regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
      AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL AS ok_created_at
  FROM l
),
c AS (
  SELECT extract_id, line_no, extracted_at, substr(connection_id, 1, 10) AS project,
         CAST(user_id AS BIGINT) AS user_id, CAST(id AS BIGINT) AS id, event_name,
         CAST(page_id AS BIGINT) AS page_id, CAST(created_at AS TIMESTAMP) AS created_at
  FROM v
  WHERE ok_user_id AND ok_id AND ok_event_name AND ok_page_id AND ok_created_at
)
SELECT * FROM c
