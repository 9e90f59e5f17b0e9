-- Sessions of accepted daily slices, with the midnight that closes their slice.
WITH session_rows AS (
  SELECT *, CASE WHEN updated_at = date_trunc('day', updated_at) THEN updated_at
                 ELSE date_trunc('day', updated_at) + INTERVAL 1 DAY END AS slice_end
  FROM user_sessions
),
event_rows AS (
  SELECT *, CASE WHEN created_at = date_trunc('day', created_at) THEN created_at
                 ELSE date_trunc('day', created_at) + INTERVAL 1 DAY END AS slice_end
  FROM site_events
),
refused AS (
  SELECT project, slice_end FROM session_rows
  WHERE length(page_name) > 50 OR id NOT BETWEEN -2147483648 AND 2147483647
  UNION
  SELECT project, slice_end FROM event_rows
  WHERE length(event_name) > 50 OR id NOT BETWEEN -2147483648 AND 2147483647
     OR page_id NOT BETWEEN -2147483648 AND 2147483647 OR page_id NOT IN (SELECT id FROM site_pages)
)
SELECT DISTINCT project, user_id, id, active, page_name, last_activity_at, created_at, updated_at,
       CAST(slice_end AS TIMESTAMP) AS slice_end
FROM session_rows ANTI JOIN refused USING (project, slice_end)
