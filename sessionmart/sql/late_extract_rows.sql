-- Staged lines whose own valid time lies outside their batch's ten-minute slice.
WITH t AS (
  SELECT DISTINCT 'sessions' AS entity, extract_id, line_no, extracted_at, updated_at AS v FROM session_extracts
  UNION ALL
  SELECT DISTINCT 'events', extract_id, line_no, extracted_at, created_at FROM event_extracts
),
p AS (
  SELECT entity, extract_id, line_no, extracted_at, CAST(v AS TIMESTAMP) AS row_time FROM t
  WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
    AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL
)
SELECT entity, extract_id, line_no, row_time, extracted_at,
       CASE WHEN row_time <= extracted_at - INTERVAL 10 MINUTE THEN 'late' ELSE 'future' END AS kind,
       CAST(trunc((epoch_us(extracted_at) - epoch_us(row_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM p
WHERE row_time <= extracted_at - INTERVAL 10 MINUTE OR row_time > extracted_at
