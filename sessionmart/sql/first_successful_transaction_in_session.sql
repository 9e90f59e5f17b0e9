-- Earliest successful payment of a session's user between session start and last update.
SELECT s.user_id, s.project, s.id, min(p.created_at) AS created_at
FROM user_sessions s
JOIN payments p ON p.project = s.project AND p.user_id = s.user_id
WHERE p.success AND p.created_at >= s.created_at AND p.created_at <= s.updated_at
GROUP BY s.user_id, s.project, s.id
