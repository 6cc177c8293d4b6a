-- needs: class_cells
SELECT source_location_id, source_location_name, destination_location_id, destination_location_name,
    ship_month, unloading_stop_count,
    spot.avg_rate_cost AS avg_spot_rate_cost, spot.order_count AS spot_order_count, spot.order_list AS spot_order_list,
    other.avg_rate_cost AS avg_non_spot_rate_cost, other.order_count AS non_spot_order_count,
    other.order_list AS non_spot_order_list,
    spot.rounded_rate AS rounded_spot_rate, other.rounded_rate AS rounded_non_spot_rate
FROM (FROM class_cells WHERE rate_class = 'SPOT') AS spot
FULL JOIN (FROM class_cells WHERE rate_class = 'NON_SPOT') AS other USING (
    source_location_id, source_location_name, destination_location_id, destination_location_name,
    ship_month, unloading_stop_count
)
WHERE spot.avg_rate_cost != 0 OR other.avg_rate_cost != 0
