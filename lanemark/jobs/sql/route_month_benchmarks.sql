-- needs: routed_charges
WITH per_class AS (
    SELECT route_key, year_month, rate_class, count(DISTINCT freight_order_number) AS orders,
        round(((sum(amount) * 10000)::HUGEINT // nullif(count(amount), 0))::DECIMAL(30, 0) * 0.0001, 2)
            ::DECIMAL(28, 2) AS rate
    FROM routed_charges
    GROUP BY ALL
)
SELECT route_key, year_month, spot.rate AS avg_spot_rate_cost, other.rate AS avg_non_spot_rate_cost,
    coalesce(spot.orders, 0) AS sample_orders_spot, coalesce(other.orders, 0) AS sample_orders_non_spot
FROM (FROM per_class WHERE rate_class = 'SPOT') AS spot
FULL JOIN (FROM per_class WHERE rate_class = 'NON_SPOT') AS other USING (route_key, year_month)
WHERE spot.rate != 0 OR other.rate != 0
