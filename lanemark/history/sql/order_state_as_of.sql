-- needs: priced_events
SELECT order_id,
    max(new_value) FILTER (place = 1 AND field_name = 'CARRIER_ID') AS carrier_id,
    max(new_value) FILTER (place = 1 AND field_name = 'RESOURCE_ID') AS resource_id,
    max(amount_eur) FILTER (place = 1 AND field_name = 'NET_AMOUNT') AS amount_eur,
    count(*) AS change_count, max(change_timestamp) AS last_change
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, field_name
        ORDER BY change_timestamp DESC, change_number DESC, new_value DESC, old_currency DESC NULLS LAST
    ) AS place
    FROM priced_events
    WHERE change_timestamp <= TIMESTAMP '2026-01-01 00:00:00'
)
GROUP BY order_id
