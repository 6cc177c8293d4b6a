-- needs: fleet_takeovers, net_amount_changes
SELECT DISTINCT ON (order_id) order_id, amount_eur AS earlier_assigned_cost,
    earlier_carrier_id AS earlier_assigned_carrier_id, change_timestamp, source_currency
FROM fleet_takeovers JOIN net_amount_changes USING (order_id)
WHERE external_start <= change_timestamp AND change_timestamp < external_end AND amount_eur > 0
ORDER BY change_timestamp DESC, change_number DESC, amount_eur DESC, source_currency DESC NULLS LAST
