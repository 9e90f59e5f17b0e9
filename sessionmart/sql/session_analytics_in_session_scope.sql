-- Revenue mart with first payment times taken inside each session.
WITH tiu AS (
  SELECT CAST(p.amount AS DECIMAL(19,4)) * r.exchange_rate AS amount_in_usd,
         p.success, p.created_at, p.user_id, p.id, p.project
  FROM payments p
  JOIN exchange_rates r
    ON r.currency_from = p.currency AND r.currency_to = 'USD'
   AND r.currency_date = CAST(p.created_at AS DATE)
),
sums AS (
  SELECT s.project, s.user_id, s.id, sum(t.amount_in_usd) AS sum_in_usd
  FROM user_sessions s
  JOIN tiu t ON t.project = s.project AND t.user_id = s.user_id
  WHERE t.success AND t.created_at >= s.created_at AND t.created_at <= s.updated_at
  GROUP BY s.project, s.user_id, s.id
),
f1 AS (
  SELECT s.project, s.user_id, s.id, min(p.created_at) AS created_at
  FROM user_sessions s JOIN payments p ON p.project = s.project AND p.user_id = s.user_id
  WHERE p.success AND p.created_at >= s.created_at AND p.created_at <= s.updated_at
  GROUP BY s.project, s.user_id, s.id
),
f2 AS (
  SELECT s.project, s.user_id, s.id, min(p.created_at) AS created_at
  FROM user_sessions s JOIN payments p ON p.project = s.project AND p.user_id = s.user_id
  WHERE p.success AND p.currency = 'USD'
    AND p.created_at >= s.created_at AND p.created_at <= s.updated_at
  GROUP BY s.project, s.user_id, s.id
)
SELECT m.project, m.id, m.user_id, m.sum_in_usd,
       f1.created_at AS first_successful_transaction,
       f2.created_at AS first_successful_transaction_in_usd
FROM sums m
LEFT JOIN f1 ON f1.project = m.project AND f1.id = m.id AND f1.user_id = m.user_id
LEFT JOIN f2 ON f2.project = m.project AND f2.id = m.id AND f2.user_id = m.user_id
