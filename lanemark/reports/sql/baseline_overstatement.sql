-- needs: balances, cheapest_contract_baseline
SELECT route_key, count(*) AS orders, sum(cost_balance) AS total_balance,
    sum(baseline_balance) AS total_baseline_balance, total_balance - total_baseline_balance AS overstatement,
    count(*) FILTER (baseline_balance < 0 AND cost_balance >= 0) AS false_loss_orders,
    count(*) FILTER (cost_balance < 0 AND baseline_balance >= 0) AS hidden_loss_orders
FROM balances JOIN cheapest_contract_baseline USING (order_key)
WHERE cost_balance IS NOT NULL AND baseline_balance IS NOT NULL
GROUP BY route_key
