-- Exact dollar value of each convertible payment.
SELECT p.project, p.id, p.user_id, p.amount, r.exchange_rate,
       CAST(p.amount AS DECIMAL(19,4)) * r.exchange_rate AS amount_in_usd
FROM payments p
JOIN exchange_rates r
  ON r.currency_from = p.currency AND r.currency_to = 'USD'
 AND r.currency_date = CAST(p.created_at AS DATE)
