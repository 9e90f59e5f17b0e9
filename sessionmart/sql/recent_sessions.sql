-- Sessions updated in the day before 2026-03-28 00:00, lower bound excluded, upper included.
SELECT project, user_id, id, active, page_name, last_activity_at, created_at, updated_at FROM user_sessions
WHERE updated_at > TIMESTAMP '2026-03-27 00:00:00' AND updated_at <= TIMESTAMP '2026-03-28 00:00:00'
