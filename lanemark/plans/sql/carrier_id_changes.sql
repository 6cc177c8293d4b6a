-- needs: order_change_events
SELECT * FROM order_change_events WHERE field_name = 'CARRIER_ID'
