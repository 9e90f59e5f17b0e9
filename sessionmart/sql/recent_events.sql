-- Events of the day before 2026-03-28 00:00, lower bound excluded, upper included.
SELECT user_id, id, project, event_name, page_id, created_at FROM site_events
WHERE created_at > TIMESTAMP '2026-03-27 00:00:00' AND created_at <= TIMESTAMP '2026-03-28 00:00:00'
