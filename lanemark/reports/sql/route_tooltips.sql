-- needs: balances
SELECT route_key, count(*) AS orders, max(ship_date) AS last_ship_date, median(cost_balance::DOUBLE) AS median_balance,
    first(order_key ORDER BY cost_balance, order_key) FILTER (cost_balance IS NOT NULL) AS worst_order_key,
    first(cost_balance_source_key ORDER BY rule_orders DESC, cost_balance_source_key) AS main_source_key,
    [
        coalesce(sum(cost_balance) FILTER (month = '2026-01'), 0),
        coalesce(sum(cost_balance) FILTER (month = '2026-02'), 0),
        coalesce(sum(cost_balance) FILTER (month = '2026-03'), 0),
        coalesce(sum(cost_balance) FILTER (month = '2026-04'), 0),
        coalesce(sum(cost_balance) FILTER (month = '2026-05'), 0),
        coalesce(sum(cost_balance) FILTER (month = '2026-06'), 0)
    ] AS recent_balances
FROM (
    SELECT *, strftime(ship_date, '%Y-%m') AS month,
        count(*) OVER (PARTITION BY route_key, cost_balance_source_key) AS rule_orders
    FROM balances
)
WHERE route_key IS NOT NULL
GROUP BY route_key
