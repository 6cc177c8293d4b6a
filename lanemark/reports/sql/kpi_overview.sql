-- needs: balances
SELECT count(*) AS orders, count(cost_balance) AS compared_orders,
    count(*) FILTER (cost_balance > 0) AS saving_orders, count(*) FILTER (cost_balance < 0) AS loss_orders,
    coalesce(sum(df_cost_corrected), 0) AS total_fleet_cost,
    coalesce(sum(df_cost_corrected) FILTER (cost_balance IS NOT NULL), 0) AS compared_fleet_cost,
    coalesce(sum(alternative_cost), 0) AS total_alternative_cost,
    coalesce(sum(cost_balance), 0) AS total_balance,
    compared_orders / nullif(orders, 0) AS compared_share,
    total_balance::DOUBLE / nullif(total_alternative_cost, 0) AS balance_ratio,
    sum(df_cost_corrected) FILTER (total_distance_km > 0)::DOUBLE
        / sum(total_distance_km) FILTER (total_distance_km > 0 AND df_cost_corrected IS NOT NULL) AS fleet_cost_per_km
FROM balances
