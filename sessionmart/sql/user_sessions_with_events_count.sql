-- Events per session between start and last activity, both ends inclusive.
SELECT s.project, s.user_id, s.id, count(*) AS amount_of_events_in_session
FROM user_sessions s
JOIN site_events e ON e.project = s.project AND e.user_id = s.user_id
WHERE e.created_at >= s.created_at AND e.created_at <= s.last_activity_at
GROUP BY s.project, s.user_id, s.id
