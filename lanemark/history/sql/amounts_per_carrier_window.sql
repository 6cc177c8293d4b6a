-- needs: carrier_windows, net_amount_changes
SELECT period.order_id, start_timestamp, carrier_id,
    count(*) FILTER (change_timestamp >= start_timestamp) AS amount_changes,
    last(amount_eur ORDER BY change_timestamp, change_number, amount_eur) FILTER (change_timestamp < start_timestamp)
        AS opening_amount,
    max(amount_eur) FILTER (change_timestamp >= start_timestamp) AS highest_amount,
    last(amount_eur ORDER BY change_timestamp, change_number, amount_eur) AS closing_amount
FROM carrier_windows AS period
LEFT JOIN (FROM net_amount_changes WHERE amount_eur > 0) AS price
    ON price.order_id = period.order_id AND change_timestamp < coalesce(end_timestamp, 'infinity')
GROUP BY ALL
