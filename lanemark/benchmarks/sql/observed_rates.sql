-- needs: route_month_benchmarks
SELECT *, (year_month || '-01')::DATE AS month
FROM (
    SELECT route_key, 'SPOT' AS rate_class, year_month, avg_spot_rate_cost AS rate FROM route_month_benchmarks
    UNION ALL
    SELECT route_key, 'NON_SPOT', year_month, avg_non_spot_rate_cost FROM route_month_benchmarks
)
WHERE rate IS NOT NULL
