-- needs: rate_cells
SELECT * EXCLUDE (rounded_spot_rate, rounded_non_spot_rate),
    format('{}|{}|{}|{}', source_location_id, destination_location_id, ship_month, unloading_stop_count)
        AS lane_month_stops_key
FROM rate_cells
