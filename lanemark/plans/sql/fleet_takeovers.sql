-- needs: carrier_timeline, last_carrier_status, earlier_external_carrier
SELECT order_id, outside.carrier_id AS earlier_carrier_id,
    outside.start_timestamp AS external_start, outside.end_timestamp AS external_end,
    min(later.start_timestamp) AS takeover_timestamp, ending.carrier_id AS final_carrier_id
FROM earlier_external_carrier AS outside
JOIN last_carrier_status AS ending USING (order_id)
JOIN carrier_timeline AS later USING (order_id)
WHERE ending.is_internal_fleet = 1 AND later.is_internal_fleet = 1 AND later.start_timestamp > outside.start_timestamp
GROUP BY ALL
