-- needs: balances, fleet_orders, benchmark_rates
WITH gaps AS (
    SELECT fleet_orders.*, route_key, is_spot,
        source_location_id || source_location_name || destination_location_id || destination_location_name
            || ship_month || unloading_stop_count IS NULL AS is_incomplete
    FROM balances JOIN fleet_orders USING (order_key)
    WHERE cost_balance_source_key = 6
)
SELECT order_key, route_key, is_spot,
    CASE
        WHEN is_incomplete THEN 'INCOMPLETE_KEY'
        WHEN bool_or(rate.ship_month = gaps.ship_month AND rate.unloading_stop_count = gaps.unloading_stop_count)
            THEN 'NAME_DIFFERS'
        WHEN bool_or(rate.ship_month = gaps.ship_month) THEN 'OTHER_STOPS'
        WHEN count(rate.ship_month) > 0 THEN 'OTHER_MONTH'
        ELSE 'NO_HISTORY'
    END AS reason,
    if(is_incomplete, NULL, count(DISTINCT rate.ship_month)) AS months_with_rate
FROM gaps
LEFT JOIN benchmark_rates AS rate
    ON rate.source_location_id = gaps.source_location_id AND rate.destination_location_id = gaps.destination_location_id
    AND if(is_spot, avg_spot_rate_cost, avg_non_spot_rate_cost) IS NOT NULL
GROUP BY order_key, route_key, is_spot, is_incomplete
