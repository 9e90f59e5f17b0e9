-- Payments of users without any stored session in that project.
SELECT p.project, p.id, p.user_id, p.created_at, p.amount, p.currency, p.success
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM user_sessions s WHERE s.project = p.project AND s.user_id = p.user_id)
