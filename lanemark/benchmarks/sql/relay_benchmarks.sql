-- needs: relay_legs
WITH RECURSIVE chains(origin, target, relay_cost, legs) USING KEY (origin, target) AS (
    SELECT source_location_id, destination_location_id, direct_cost::DECIMAL(38, 2), 1 FROM relay_legs
    UNION ALL
    (
        SELECT DISTINCT ON (chain.origin, leg.destination_location_id)
            chain.origin, leg.destination_location_id, chain.relay_cost + leg.direct_cost AS cost, chain.legs + 1
        FROM chains AS chain
        JOIN relay_legs AS leg ON leg.source_location_id = chain.target
        LEFT JOIN recurring.chains AS known ON known.origin = chain.origin AND known.target = leg.destination_location_id
        WHERE coalesce(chain.relay_cost + leg.direct_cost < known.relay_cost, true)
        ORDER BY cost
    )
)
SELECT route.route_key, direct_cost, relay_cost, legs
FROM dim_route AS route
JOIN chains ON origin = route.source_location_id AND target = route.destination_location_id AND origin != target
LEFT JOIN relay_legs USING (route_key)
