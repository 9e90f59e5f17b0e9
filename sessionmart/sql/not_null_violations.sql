-- Required staged fields that are NULL, one row per line and field.
WITH s AS (SELECT DISTINCT * FROM session_extracts), e AS (SELECT DISTINCT * FROM event_extracts)
SELECT 'sessions' AS entity, extract_id, line_no, column_name FROM (
  SELECT extract_id, line_no, 'user_id' AS column_name FROM s WHERE user_id IS NULL
  UNION ALL SELECT extract_id, line_no, 'id' FROM s WHERE id IS NULL
  UNION ALL SELECT extract_id, line_no, 'active' FROM s WHERE active IS NULL
  UNION ALL SELECT extract_id, line_no, 'page_name' FROM s WHERE page_name IS NULL
  UNION ALL SELECT extract_id, line_no, 'last_activity_at' FROM s WHERE last_activity_at IS NULL
  UNION ALL SELECT extract_id, line_no, 'created_at' FROM s WHERE created_at IS NULL
  UNION ALL SELECT extract_id, line_no, 'updated_at' FROM s WHERE updated_at IS NULL)
UNION ALL
SELECT 'events', extract_id, line_no, column_name FROM (
  SELECT extract_id, line_no, 'user_id' AS column_name FROM e WHERE user_id IS NULL
  UNION ALL SELECT extract_id, line_no, 'id' FROM e WHERE id IS NULL
  UNION ALL SELECT extract_id, line_no, 'event_name' FROM e WHERE event_name IS NULL
  UNION ALL SELECT extract_id, line_no, 'page_id' FROM e WHERE page_id IS NULL
  UNION ALL SELECT extract_id, line_no, 'created_at' FROM e WHERE created_at IS NULL)
