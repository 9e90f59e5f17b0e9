-- Distinct staged lines per project, day, entity and batch.
WITH l AS (
  SELECT DISTINCT 'sessions' AS entity, extract_id, line_no, connection_id, extracted_at FROM session_extracts
  UNION ALL
  SELECT DISTINCT 'events', extract_id, line_no, connection_id, extracted_at FROM event_extracts
)
SELECT substr(connection_id, 1, 10) AS project, strftime(extracted_at, '%Y_%m_%d') AS day,
       entity, extract_id, count(*) AS rows
FROM l GROUP BY ALL
