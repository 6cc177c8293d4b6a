-- needs: priced_events
SELECT order_id, change_number, change_timestamp, amount_eur, previous_amount_eur, old_currency AS source_currency
FROM priced_events
WHERE field_name = 'NET_AMOUNT'
