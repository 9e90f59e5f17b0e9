-- Connections, their project tags, batch counts and shared tags.
WITH ids AS (
  SELECT connection_id, extract_id FROM session_extracts
  UNION ALL SELECT connection_id, extract_id FROM event_extracts
),
c AS (
  SELECT connection_id, substr(connection_id, 1, 10) AS project, count(DISTINCT extract_id) AS batches
  FROM ids GROUP BY connection_id
)
SELECT connection_id, project, batches, count(*) OVER (PARTITION BY project) > 1 AS collides FROM c
