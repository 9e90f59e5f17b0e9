-- Payments converted at the same-day rate into USD of their exact currency text.
SELECT CAST(p.amount AS DECIMAL(19,4)) * r.exchange_rate AS amount_in_usd,
       p.success, 'USD' AS currency, p.created_at, p.user_id, p.id, p.project
FROM payments p
JOIN exchange_rates r
  ON r.currency_from = p.currency AND r.currency_to = 'USD'
 AND r.currency_date = CAST(p.created_at AS DATE)
