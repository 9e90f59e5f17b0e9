-- Views of one page directly followed by a view of another in the same session.
WITH visited AS (
  SELECT s.project, s.user_id, s.id, e.id AS event_id, e.created_at AS event_at, e.page_id
  FROM user_sessions s JOIN site_events e ON e.project = s.project AND e.user_id = s.user_id
   AND e.created_at BETWEEN s.created_at AND s.last_activity_at
),
views AS (
  SELECT * FROM visited
  QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY project, user_id, id ORDER BY event_at, event_id)
),
steps AS (
  SELECT project, user_id, id, page_id, lead(page_id) OVER (PARTITION BY project, user_id, id ORDER BY event_at, event_id) AS next_id
  FROM views
),
totals AS (SELECT project, page_id, count(*) AS n FROM steps GROUP BY ALL)
SELECT s.project, s.page_id AS from_page_id, s.next_id AS to_page_id, f.name AS from_page_name, t.name AS to_page_name,
       count(*) AS steps, count(DISTINCT (s.user_id, s.id)) AS sessions, count(*) / any_value(n)::DOUBLE AS share
FROM steps s JOIN totals USING (project, page_id)
LEFT JOIN site_pages f ON f.id = s.page_id LEFT JOIN site_pages t ON t.id = s.next_id
WHERE s.next_id IS NOT NULL GROUP BY ALL
