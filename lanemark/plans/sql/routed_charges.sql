-- needs: classified_charges, lanes
SELECT route_key, rate_class, freight_order_number, carrier_id, ship_date,
    ship_month AS year_month, year(ship_date)::INT AS ship_year, target_amount_eur AS amount
FROM classified_charges JOIN lanes USING (source_location_id, destination_location_id)
