-- needs: carrier_id_changes, resource_fleet_changes
SELECT order_id, change_timestamp AS boundary_timestamp
FROM resource_fleet_changes AS truck
ANTI JOIN carrier_id_changes AS carrier
    ON truck.order_id = carrier.order_id AND abs(epoch(truck.change_timestamp - carrier.change_timestamp)) <= 60
UNION
SELECT order_id, change_timestamp FROM carrier_id_changes
