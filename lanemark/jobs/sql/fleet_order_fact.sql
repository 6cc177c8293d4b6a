-- needs: routed_orders, earlier_assigned_cost, lowest_spot_bid, rank_1_carrier_cost, rate_cells
SELECT order_key, order_id, route_key, ship_date, market_org, tender_type, service_request, total_distance_km,
    df_cost_corrected, round(earlier.earlier_assigned_cost, 2)::DECIMAL(28, 2) AS earlier_assigned_cost,
    earlier_assigned_carrier_id, bid.lowest_spot_bid,
    rounded_spot_rate AS avg_spot_rate_cost, rounded_non_spot_rate AS avg_non_spot_rate_cost,
    contract.rank_1_carrier_cost
FROM routed_orders
LEFT JOIN earlier_assigned_cost AS earlier USING (order_id)
LEFT JOIN lowest_spot_bid AS bid USING (order_key)
LEFT JOIN rank_1_carrier_cost AS contract USING (order_key)
LEFT JOIN rate_cells USING (
    source_location_id, source_location_name, destination_location_id, destination_location_name,
    ship_month, unloading_stop_count
)
WHERE execution = 'FLEET'
