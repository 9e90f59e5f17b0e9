-- Successful payments made in exactly 'USD'.
SELECT project, id, user_id, created_at, amount, currency, success
FROM payments WHERE success AND currency = 'USD'
