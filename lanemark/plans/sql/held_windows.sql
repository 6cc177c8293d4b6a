-- needs: carrier_windows, resource_fleet_changes
SELECT order_id, start_timestamp, end_timestamp, carrier_id,
    CASE
        WHEN coalesce(carrier_id, '') = '' THEN 'BLANK'
        WHEN regexp_full_match(carrier_id, '(?s)DF_CARRIER_0[123]|INTERNAL.+') THEN 'NAMED'
        WHEN NOT regexp_full_match(carrier_id, 'DF_CARRIER_0[45]') THEN 'EXTERNAL'
        WHEN 300 >= (
            SELECT min(abs(epoch(change_timestamp - start_timestamp)))
            FROM resource_fleet_changes AS truck WHERE truck.order_id = carrier_windows.order_id
        ) THEN 'PROVEN'
        ELSE 'UNPROVEN'
    END AS kind
FROM carrier_windows
