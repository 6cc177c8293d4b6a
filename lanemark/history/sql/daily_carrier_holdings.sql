-- needs: held_windows, fleet_orders
SELECT midnight::DATE AS snapshot_date, if(kind IN ('NAMED', 'PROVEN'), 'FLEET', kind) AS holder,
    count(*) AS orders, count(DISTINCT carrier_id) FILTER (kind != 'BLANK') AS carriers
FROM held_windows
JOIN (SELECT order_id, max(ship_date)::TIMESTAMP AS shipped FROM fleet_orders GROUP BY ALL) USING (order_id)
JOIN generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS days(midnight)
    ON midnight BETWEEN start_timestamp AND shipped AND coalesce(midnight < end_timestamp, true)
GROUP BY ALL
