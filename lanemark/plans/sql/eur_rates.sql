-- EUR per unit of each known currency.
SELECT * FROM (VALUES ('EUR', 1.00), ('PLN', 0.22), ('CHF', 0.95), ('GBP', 1.15)) AS rates(currency, eur_rate)
