-- needs: fleet_takeovers, net_amount_changes
SELECT DISTINCT ON (order_id) order_id, previous_amount_eur AS earlier_assigned_cost,
    earlier_carrier_id AS earlier_assigned_carrier_id, change_timestamp, source_currency
FROM fleet_takeovers JOIN net_amount_changes USING (order_id)
ORDER BY change_timestamp, change_number DESC, previous_amount_eur DESC NULLS LAST, source_currency DESC NULLS LAST
