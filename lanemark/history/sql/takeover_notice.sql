-- needs: fleet_takeovers, fleet_orders
SELECT earlier_carrier_id, count(*) AS takeovers, count(*) FILTER (notice < 24) AS short_notice_takeovers,
    quantile_cont(notice, 0.1) AS p10_hours, median(notice) AS median_hours, quantile_cont(notice, 0.9) AS p90_hours
FROM (
    SELECT earlier_carrier_id, epoch(max(ship_date)::TIMESTAMP - takeover_timestamp) / 3600 AS notice
    FROM fleet_takeovers JOIN fleet_orders USING (order_id)
    GROUP BY order_id, earlier_carrier_id, takeover_timestamp
)
WHERE notice IS NOT NULL
GROUP BY ALL
