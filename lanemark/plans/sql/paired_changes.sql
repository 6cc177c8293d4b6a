-- needs: fleet_orders, timed_headers
SELECT order_id, change_number, change_timestamp, change_date, change_time,
    field_name, old_value, new_value, old_currency
FROM change_position
JOIN timed_headers USING (change_number)
JOIN fleet_orders ON object_class = 'TRANSPORT_ORDER' AND object_id = order_key
WHERE field_name IN ('CARRIER_ID', 'NET_AMOUNT', 'RESOURCE_ID') AND NOT contains(old_value || new_value, '-')
