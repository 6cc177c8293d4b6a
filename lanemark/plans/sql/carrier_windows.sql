-- needs: carrier_change_boundaries, carrier_id_changes
WITH prevailing AS (
    SELECT * FROM carrier_id_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, change_timestamp ORDER BY change_number DESC, new_value DESC, old_value DESC
    )
)
SELECT this.order_id, this.boundary_timestamp AS start_timestamp, later.boundary_timestamp AS end_timestamp,
    change_timestamp AS carrier_change_timestamp, old_value, new_value AS carrier_id
FROM carrier_change_boundaries AS this
ASOF LEFT JOIN carrier_change_boundaries AS later
    ON this.order_id = later.order_id AND this.boundary_timestamp < later.boundary_timestamp
ASOF LEFT JOIN prevailing ON this.order_id = prevailing.order_id AND this.boundary_timestamp >= change_timestamp
