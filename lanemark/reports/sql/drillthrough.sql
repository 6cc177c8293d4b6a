-- needs: balances
SELECT order_key, order_id, route_key, operating_region, lane_city, lane_country,
    ship_date, tender_type, service_request,
    (
        SELECT carrier_name FROM carrier_master WHERE carrier_id = earlier_assigned_carrier_id
        ORDER BY carrier_key LIMIT 1
    ) AS earlier_carrier_name,
    cost_balance_source_key, df_cost_corrected, alternative_cost, cost_balance
FROM balances LEFT JOIN dim_route USING (route_key)
