-- needs: benchmark_rates, earlier_assigned_cost, fleet_order_fact, cost_balance, route_month_benchmarks, dim_calendar
SELECT table_name, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'benchmark_rates', count(*), sum(coalesce(spot_order_count, 0) + coalesce(non_spot_order_count, 0))::BIGINT
    FROM benchmark_rates
    UNION ALL SELECT 'earlier_assigned_cost', count(*), round(sum(earlier_assigned_cost), 2) FROM earlier_assigned_cost
    UNION ALL SELECT 'fleet_order_fact', count(*), sum(df_cost_corrected) FROM fleet_order_fact
    UNION ALL SELECT 'cost_balance', count(*), sum(cost_balance) FROM cost_balance
    UNION ALL SELECT 'route_month_benchmarks', count(*), sum(sample_orders_spot + sample_orders_non_spot)::BIGINT
    FROM route_month_benchmarks
    UNION ALL SELECT 'dim_calendar', count(*), sum(fleet_orders)::BIGINT FROM dim_calendar
) AS measured(table_name, row_count, total)
