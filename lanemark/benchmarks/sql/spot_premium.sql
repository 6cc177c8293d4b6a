-- needs: route_month_benchmarks
SELECT route_key, count(*) AS months, count(*) FILTER (spot < contracted) AS months_spot_cheaper,
    sum(sample_orders_spot)::BIGINT AS spot_orders,
    sum(sample_orders_spot * (spot - contracted)) AS extra_cost,
    extra_cost::DOUBLE / sum(sample_orders_spot * contracted) AS premium_ratio,
    first(year_month ORDER BY spot - contracted DESC, year_month) AS peak_month
FROM (SELECT *, avg_spot_rate_cost AS spot, avg_non_spot_rate_cost AS contracted FROM route_month_benchmarks)
WHERE spot > 0 AND contracted > 0
GROUP BY route_key
