-- needs: eligible_orders, lanes
SELECT * FROM eligible_orders LEFT JOIN lanes USING (source_location_id, destination_location_id)
