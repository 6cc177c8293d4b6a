-- needs: observed_rates
WITH wanted AS (
    SELECT route_key, rate_class, unnest(generate_series(min(month), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month
    FROM observed_rates
    GROUP BY route_key, rate_class
)
SELECT route_key, rate_class, strftime(wanted.month, '%Y-%m') AS year_month, rate, seen.year_month AS source_month,
    date_diff('month', seen.month, wanted.month)::INT AS age_months
FROM wanted ASOF JOIN observed_rates AS seen USING (route_key, rate_class, month)
WHERE age_months <= 3
