-- Calendar day of each payment.
SELECT project, id, user_id, CAST(created_at AS DATE) AS transaction_date FROM payments
