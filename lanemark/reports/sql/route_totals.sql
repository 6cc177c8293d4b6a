-- needs: balances
SELECT route_key, lane_city, operating_region, count(*) AS compared_orders,
    sum(coalesce(df_cost_corrected, 0)) AS total_fleet_cost, sum(alternative_cost) AS total_alternative_cost,
    sum(cost_balance) AS total_balance
FROM balances JOIN dim_route USING (route_key)
WHERE cost_balance IS NOT NULL
GROUP BY ALL
