-- needs: classified_charges
WITH valued AS (
    SELECT rate_class, freight_order_number, target_amount_eur AS amount,
        [source_location_id, source_location_name, destination_location_id, destination_location_name,
            ship_month, unloading_stop_count::VARCHAR] AS cell
    FROM classified_charges
    WHERE amount IS NOT NULL AND list_count(cell) = 6
),
cases AS (
    SELECT rate_class, cell, own.freight_order_number, actual,
        count(DISTINCT peer.freight_order_number) AS peers, abs(avg(peer.amount) - actual) AS error
    FROM (SELECT rate_class, cell, freight_order_number, sum(amount) AS actual FROM valued GROUP BY ALL) AS own
    JOIN valued AS peer USING (rate_class, cell)
    WHERE actual > 0 AND peer.freight_order_number != own.freight_order_number
    GROUP BY rate_class, cell, own.freight_order_number, actual
)
SELECT rate_class,
    CASE WHEN peers >= 20 THEN '20+' WHEN peers >= 5 THEN '5-19' WHEN peers >= 2 THEN '2-4' ELSE '1' END AS peer_band,
    count(*) AS cases, avg(error) AS mean_absolute_error, avg(error / actual) AS mean_relative_error
FROM cases
GROUP BY ALL
