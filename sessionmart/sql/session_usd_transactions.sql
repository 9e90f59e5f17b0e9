-- Sessions paired with their user's successful converted payments between start and last update.
WITH tiu AS (
  SELECT CAST(p.amount AS DECIMAL(19,4)) * r.exchange_rate AS amount_in_usd,
         p.success, p.created_at, p.user_id, p.id, p.project
  FROM payments p
  JOIN exchange_rates r
    ON r.currency_from = p.currency AND r.currency_to = 'USD'
   AND r.currency_date = CAST(p.created_at AS DATE)
)
SELECT s.project, s.user_id, s.id, t.id AS transaction_id, t.amount_in_usd
FROM user_sessions s
JOIN tiu t ON t.project = s.project AND t.user_id = s.user_id
WHERE t.success AND t.created_at >= s.created_at AND t.created_at <= s.updated_at
