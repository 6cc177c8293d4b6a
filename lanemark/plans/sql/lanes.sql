SELECT source_location_id, destination_location_id, min(route_key) AS route_key FROM dim_route GROUP BY ALL
