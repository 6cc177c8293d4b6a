-- needs: carrier_timeline
WITH spells AS (
    SELECT * FROM carrier_timeline
    WHERE is_blank_carrier = 0
    QUALIFY carrier_id IS DISTINCT FROM lag(carrier_id) OVER (PARTITION BY order_id ORDER BY start_timestamp)
)
SELECT earlier.carrier_id AS from_carrier_id, later.carrier_id AS to_carrier_id,
    count(*) AS switches, count(DISTINCT earlier.order_id) AS orders, sum(later.is_internal_fleet)::BIGINT AS into_fleet,
    avg(epoch(later.start_timestamp - earlier.start_timestamp)) AS mean_held_seconds
FROM spells AS earlier
ASOF JOIN spells AS later ON earlier.order_id = later.order_id AND earlier.start_timestamp < later.start_timestamp
GROUP BY ALL
