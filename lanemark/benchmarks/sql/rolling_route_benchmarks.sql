-- needs: routed_charges
WITH valued AS (FROM routed_charges WHERE amount IS NOT NULL)
SELECT route_key, rate_class, own.year_month, count(*) AS charge_count,
    count(DISTINCT freight_order_number) AS order_count, count(DISTINCT valued.year_month)::INT AS months_with_charges,
    round(((sum(amount) * 10000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.0001, 2)::DECIMAL(28, 2) AS rolling_rate
FROM (SELECT DISTINCT route_key, rate_class, year_month FROM valued) AS own
JOIN valued USING (route_key, rate_class)
WHERE date_diff('month', ship_date, (own.year_month || '-01')::DATE) BETWEEN 0 AND 2
GROUP BY ALL
