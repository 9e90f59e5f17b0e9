-- Currency texts and days that have payments but no rate into USD.
SELECT p.currency, CAST(p.created_at AS DATE) AS currency_date, count(*) AS payments,
       count(*) FILTER (WHERE p.success) AS successful, sum(p.amount) AS amount
FROM payments p
WHERE NOT EXISTS (
  SELECT 1 FROM exchange_rates r
  WHERE r.currency_from = p.currency AND r.currency_to = 'USD'
    AND r.currency_date = CAST(p.created_at AS DATE))
GROUP BY p.currency, CAST(p.created_at AS DATE)
