-- needs: routed_orders
-- The textbook formulas on exact sums of cents and kilometres.
WITH sums AS (
    SELECT operating_region, year(ship_date)::INT AS ship_year, count(*) AS orders, sum(km) AS kms, sum(cent) AS cents,
        orders * sum(km * km) - kms * kms AS km_spread,
        orders * sum(cent * cent) - cents * cents AS cent_spread,
        orders * sum(km * cent) - kms * cents AS joint_spread
    FROM (SELECT *, total_distance_km::HUGEINT AS km, (df_cost_corrected * 100)::HUGEINT AS cent FROM routed_orders)
    LEFT JOIN dim_route USING (route_key)
    WHERE execution = 'FLEET' AND ship_date IS NOT NULL AND km > 0 AND cent > 0
    GROUP BY 1, 2
)
SELECT operating_region, ship_year, orders,
    (cents - kms * joint_spread / km_spread) / orders / 100 AS fixed_cost,
    joint_spread / km_spread / 100 AS cost_per_km,
    joint_spread / km_spread * joint_spread / nullif(cent_spread, 0) AS r_squared
FROM sums
WHERE orders >= 3 AND km_spread > 0
