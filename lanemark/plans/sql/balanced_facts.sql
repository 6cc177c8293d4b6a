-- needs: fleet_order_fact, route_month_benchmarks
-- The rules applied to the fact under each of the two benchmark grains.
WITH facts AS (
    SELECT *, 'lane_month_stops' AS grain FROM fleet_order_fact
    UNION ALL BY NAME
    SELECT fact.* EXCLUDE (avg_spot_rate_cost, avg_non_spot_rate_cost),
        coarse.avg_spot_rate_cost, coarse.avg_non_spot_rate_cost, 'route_month' AS grain
    FROM fleet_order_fact AS fact
    LEFT JOIN route_month_benchmarks AS coarse
        ON coarse.route_key = fact.route_key AND year_month = strftime(ship_date, '%Y-%m')
),
offered AS (
    SELECT *, coalesce(lower(tender_type) = 'spot', false) AS is_spot,
        if(is_spot,
            [earlier_assigned_cost, lowest_spot_bid, avg_spot_rate_cost, NULL, NULL],
            [earlier_assigned_cost, NULL, NULL, avg_non_spot_rate_cost, rank_1_carrier_cost]) AS offers
    FROM facts
)
SELECT * EXCLUDE (offers), year(ship_date)::INT AS ship_year,
    coalesce(list_position([offer IS NOT NULL FOR offer IN offers], true), 6) AS cost_balance_source_key,
    cost_balance_source_key >= 3 AS is_fallback,
    offers[cost_balance_source_key] AS alternative_cost,
    (alternative_cost - coalesce(df_cost_corrected, 0))::DECIMAL(28, 2) AS cost_balance,
    -cost_balance AS cost_overrun
FROM offered
