-- Sessions paired with their user's events between start and last activity.
SELECT s.project, s.user_id, s.id, e.id AS event_id, e.created_at AS event_at
FROM user_sessions s
JOIN site_events e ON e.project = s.project AND e.user_id = s.user_id
WHERE e.created_at >= s.created_at AND e.created_at <= s.last_activity_at
