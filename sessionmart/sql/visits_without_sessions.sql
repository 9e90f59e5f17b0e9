-- Visits made of events that lie in no session, with pauses of at most 30 minutes.
WITH alone AS (
  SELECT e.* FROM site_events e
  WHERE NOT EXISTS (SELECT 1 FROM user_sessions s WHERE s.project = e.project AND s.user_id = e.user_id
                    AND e.created_at BETWEEN s.created_at AND s.last_activity_at)
),
marked AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS begins
  FROM alone WINDOW w AS (PARTITION BY project, user_id ORDER BY created_at, id)
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY project, user_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT project, user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
       count(DISTINCT page_id) AS pages,
       (project, user_id) IN (SELECT (project, user_id) FROM user_sessions) AS known_user
FROM numbered GROUP BY project, user_id, visit
