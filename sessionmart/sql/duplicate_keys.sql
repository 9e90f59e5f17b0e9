-- Integer keys carried by more than one line of one staged batch.
WITH lines AS (
  SELECT DISTINCT 'sessions' AS entity, extract_id, line_no, connection_id, user_id, id FROM session_extracts
  UNION ALL
  SELECT DISTINCT 'events', extract_id, line_no, connection_id, user_id, id FROM event_extracts
),
k AS (
  SELECT entity, extract_id, line_no, connection_id,
         CAST(user_id AS BIGINT) AS user_id, CAST(id AS BIGINT) AS id
  FROM lines
  WHERE regexp_full_match(user_id, '-?[0-9]+') AND length(ltrim(ltrim(user_id, '-'), '0')) <= 10
    AND TRY_CAST(user_id AS BIGINT) BETWEEN -2147483648 AND 2147483647
    AND regexp_full_match(id, '-?[0-9]+') AND length(ltrim(ltrim(id, '-'), '0')) <= 10
    AND TRY_CAST(id AS BIGINT) BETWEEN -2147483648 AND 2147483647
)
SELECT entity, extract_id, substr(min(connection_id), 1, 10) AS project, user_id, id, count(*) AS n
FROM k GROUP BY entity, extract_id, user_id, id HAVING count(*) > 1
