-- Converted revenue of successful payments per project and day.
WITH tiu AS (
  SELECT CAST(p.amount AS DECIMAL(19,4)) * r.exchange_rate AS amount_in_usd,
         p.success, p.created_at, p.user_id, p.id, p.project
  FROM payments p
  JOIN exchange_rates r
    ON r.currency_from = p.currency AND r.currency_to = 'USD'
   AND r.currency_date = CAST(p.created_at AS DATE)
),
x AS (SELECT * FROM tiu WHERE success)
SELECT project, CAST(created_at AS DATE) AS day, sum(amount_in_usd) AS revenue_usd,
       count(*) AS payments, count(DISTINCT user_id) AS payers
FROM x GROUP BY project, CAST(created_at AS DATE)
