-- Unconverted payments whose currency text differs from its trimmed upper-case form,
-- with how many would convert under that form.
WITH u AS (
  SELECT p.*, upper(trim(p.currency)) AS normalized_currency FROM payments p
  WHERE NOT EXISTS (
    SELECT 1 FROM exchange_rates r
    WHERE r.currency_from = p.currency AND r.currency_to = 'USD'
      AND r.currency_date = CAST(p.created_at AS DATE))
)
SELECT u.currency, u.normalized_currency, count(*) AS payments, sum(u.amount) AS amount,
       count(r.currency_from) AS recoverable_payments,
       sum(CASE WHEN r.currency_from IS NOT NULL THEN u.amount END) AS recoverable_amount
FROM u LEFT JOIN exchange_rates r
  ON r.currency_from = u.normalized_currency AND r.currency_to = 'USD'
 AND r.currency_date = CAST(u.created_at AS DATE)
WHERE u.currency <> u.normalized_currency
GROUP BY u.currency, u.normalized_currency
