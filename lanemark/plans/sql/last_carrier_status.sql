-- needs: carrier_timeline
SELECT order_id, start_timestamp, end_timestamp, carrier_id, is_internal_fleet, is_valid_external_carrier
FROM carrier_timeline
WHERE is_blank_carrier = 0
QUALIFY start_timestamp = max(start_timestamp) OVER (PARTITION BY order_id)
