-- Payments known to have succeeded.
SELECT project, id, user_id, created_at, amount, currency, success FROM payments WHERE success
