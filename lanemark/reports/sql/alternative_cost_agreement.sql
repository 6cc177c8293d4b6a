-- needs: fleet_order_fact
WITH pairs AS (
    SELECT range::INT AS first_source, unnest(range(range + 1, 6))::INT AS second_source FROM range(1, 5)
),
costs AS (
    SELECT [earlier_assigned_cost, lowest_spot_bid, avg_spot_rate_cost, avg_non_spot_rate_cost, rank_1_carrier_cost]
        AS cost
    FROM fleet_order_fact
),
paired AS (
    SELECT pairs.*, cost[first_source] AS a, cost[second_source] AS b
    FROM pairs LEFT JOIN costs ON cost[first_source] + cost[second_source] IS NOT NULL
)
SELECT first_source, second_source, count(a) AS orders, sum(a - b) AS total_difference,
    avg(abs(a - b)) AS mean_absolute_difference, count(*) FILTER (a > b) AS first_higher_orders,
    if(count(a) >= 3 AND count(DISTINCT a) > 1 AND count(DISTINCT b) > 1, corr(a, b), NULL) AS correlation
FROM paired
GROUP BY first_source, second_source
