-- needs: order_change_events
SELECT order_id, field_name, change_number, change_timestamp, old_value,
    lag(change_timestamp) OVER chain AS previous_timestamp, lag(new_value) OVER chain AS expected_value
FROM (SELECT DISTINCT * EXCLUDE (old_currency) FROM order_change_events)
WINDOW chain AS (PARTITION BY order_id, field_name ORDER BY change_timestamp, change_number, old_value, new_value)
QUALIFY trim(old_value, ' ') != trim(expected_value, ' ')
