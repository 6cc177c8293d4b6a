-- needs: first_fleet_after_external, direct_fleet_orders
SELECT *, NOT is_direct AND first_internal_fleet_sequence > last_external_sequence + 1 AS is_excluded
FROM (SELECT *, order_id IN (FROM direct_fleet_orders) AS is_direct FROM first_fleet_after_external)
