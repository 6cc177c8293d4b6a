-- needs: non_fleet_orders, eur_rates
SELECT DISTINCT freight_order_number, ship_date, ship_month,
    COLUMNS('^(source|destination)_location_'), unloading_stop_count, total_distance_km,
    charge.created_timestamp AS spend_created_timestamp,
    charge.* EXCLUDE (freight_order_number, created_timestamp, charge_amount),
    (charge_amount::DECIMAL(30, 6) * 10000)::DECIMAL(18, 2) AS charged_amount_local,
    (charged_amount_local::DECIMAL(30, 2) * eur_rate)::DECIMAL(22, 4) AS target_amount_eur
FROM freight_order_charges AS charge
JOIN non_fleet_orders ON order_id = freight_order_number
LEFT JOIN eur_rates ON currency = document_currency
WHERE delivery_mode = 'FTL' AND ship_date < DATE '2026-07-01'
