-- needs: fleet_orders, last_carrier_status, earlier_external_carrier, net_amount_changes, chosen_costs, excluded_orders
SELECT order_id,
    CASE
        WHEN is_internal_fleet IS NULL THEN 'NO_CARRIER_HISTORY'
        WHEN is_internal_fleet = 0 THEN 'NOT_ENDED_WITH_FLEET'
        WHEN order_id NOT IN (SELECT order_id FROM earlier_external_carrier) THEN 'NO_EXTERNAL_CARRIER'
        WHEN order_id NOT IN (SELECT order_id FROM net_amount_changes) THEN 'NO_AMOUNT_CHANGE'
        WHEN coalesce(earlier_assigned_cost, 0) < 100 THEN 'COST_UNUSABLE'
        WHEN order_id IN (FROM excluded_orders) THEN 'TENDER_GAP'
        WHEN is_main_match THEN 'MAIN_MATCH'
        ELSE 'FALLBACK_MATCH'
    END AS outcome,
    earlier_assigned_cost AS chosen_cost
FROM (SELECT DISTINCT order_id FROM fleet_orders)
LEFT JOIN last_carrier_status USING (order_id)
LEFT JOIN chosen_costs USING (order_id)
