-- needs: base_freight_charges, routed_orders, lanes
WITH outside AS (
    SELECT route_key, year(ship_date)::INT AS ship_year, count(DISTINCT freight_order_number) AS outside_orders,
        round(((sum(target_amount_eur) * 10000)::HUGEINT // outside_orders)::DECIMAL(30, 0) * 0.0001, 2)
            ::DECIMAL(28, 2) AS outside_cost_per_order
    FROM base_freight_charges JOIN lanes USING (source_location_id, destination_location_id)
    WHERE target_amount_eur IS NOT NULL
    GROUP BY route_key, ship_year
),
fleet AS (
    SELECT route_key, year(ship_date)::INT AS ship_year, count(*) AS fleet_orders,
        round(((sum(df_cost_corrected) * 10000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.0001, 2)
            ::DECIMAL(28, 2) AS fleet_cost_per_order
    FROM routed_orders
    WHERE execution = 'FLEET' AND df_cost_corrected > 0
    GROUP BY route_key, ship_year
)
SELECT route_key, ship_year, outside_orders, fleet_orders, outside_cost_per_order, fleet_cost_per_order,
    ((outside_cost_per_order - fleet_cost_per_order) * outside_orders)::DECIMAL(38, 2) AS potential_saving
FROM outside JOIN fleet USING (route_key, ship_year)
WHERE outside_cost_per_order > fleet_cost_per_order
