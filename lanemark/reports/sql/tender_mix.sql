-- needs: balances
WITH peers AS (
    SELECT ship_year AS peer_year, is_spot, count(*) AS peer_orders, avg(is_fallback::INT) AS fallback_rate
    FROM balances GROUP BY ALL
)
SELECT ship_year, is_spot, cost_balance_source_key,
    if(cost_balance_source_key = 6, 99, cost_balance_source_key) AS rule_priority, is_fallback,
    count(*) AS orders, sum(cost_balance) AS total_balance, count(*) / max(peer_orders) AS order_share, fallback_rate
FROM balances JOIN peers USING (is_spot)
WHERE ship_year IS NOT DISTINCT FROM peer_year
GROUP BY ALL
