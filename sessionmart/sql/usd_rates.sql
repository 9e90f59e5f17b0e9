-- Rates into USD.
SELECT currency_from, currency_to, exchange_rate, currency_date FROM exchange_rates WHERE currency_to = 'USD'
