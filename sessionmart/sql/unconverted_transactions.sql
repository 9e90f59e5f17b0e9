-- Payments without a same-day rate into USD for their exact currency text.
SELECT p.project, p.id, p.user_id, p.created_at, p.amount, p.currency, p.success
FROM payments p
WHERE NOT EXISTS (
  SELECT 1 FROM exchange_rates r
  WHERE r.currency_from = p.currency AND r.currency_to = 'USD'
    AND r.currency_date = CAST(p.created_at AS DATE))
