-- needs: timed_headers, lanes
SELECT check_name, checked_rows, checked_rows - passed_rows AS failed_rows
FROM (
    SELECT 'log_order', count(*), count(*) FILTER (parent_key IN (SELECT order_node_key FROM transport_orders))
    FROM transport_order_change_log
    UNION ALL
    SELECT 'charge_order', count(*), count(*) FILTER (freight_order_number IN (SELECT order_id FROM transport_orders))
    FROM freight_order_charges
    UNION ALL
    SELECT 'process_order', count(*), count(*) FILTER (order_key IN (SELECT order_key FROM transport_orders))
    FROM tendering_process
    UNION ALL
    SELECT 'step_process', count(*), count(*) FILTER (tendering_key IN (SELECT tendering_key FROM tendering_process))
    FROM tendering_steps
    UNION ALL
    SELECT 'request_step', count(*), count(*) FILTER (step_key IN (SELECT step_key FROM tendering_steps))
    FROM tendering_requests
    UNION ALL
    SELECT 'response_request', count(*), count(*) FILTER (request_key IN (SELECT request_key FROM tendering_requests))
    FROM tendering_responses
    UNION ALL
    SELECT 'response_carrier', count(*), count(*) FILTER (carrier_key IN (SELECT carrier_key FROM carrier_master))
    FROM tendering_responses
    UNION ALL
    SELECT 'position_header', count(*), count(*) FILTER (change_number IN (SELECT change_number FROM change_header))
    FROM change_position
    UNION ALL
    SELECT 'order_number', count(*), count(*) FILTER (holders = 1)
    FROM (SELECT count(order_id) OVER (PARTITION BY order_id) AS holders FROM transport_orders)
    UNION ALL
    SELECT 'order_route', count(*), count(route_key)
    FROM transport_orders LEFT JOIN lanes USING (source_location_id, destination_location_id)
    UNION ALL
    SELECT 'header_time', count(*), count(change_timestamp) FROM timed_headers
) AS checks(check_name, checked_rows, passed_rows)
