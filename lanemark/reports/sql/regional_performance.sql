-- needs: balances
WITH regions AS (
    SELECT operating_region, ship_year, count(*) AS orders, count(cost_balance) AS compared_orders,
        count(*) FILTER (cost_balance < 0) AS loss_orders, count(DISTINCT route_key) AS routes,
        sum(cost_balance) AS total_balance, avg(cost_balance) AS average_balance
    FROM balances LEFT JOIN dim_route USING (route_key)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN total_balance IS NOT NULL THEN (
        SELECT 1 + count(*) FROM regions AS rival
        WHERE rival.ship_year IS NOT DISTINCT FROM own.ship_year AND rival.total_balance > own.total_balance
    ) END::INT AS region_rank
FROM regions AS own
