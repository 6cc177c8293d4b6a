-- needs: balances
SELECT order_key, order_id, route_key, cost_balance_source_key, df_cost_corrected, alternative_cost, cost_balance,
    if(cost_balance > 0, 'SAVING', 'LOSS') AS direction,
    cost_balance::DOUBLE / nullif(abs(alternative_cost), 0) AS deviation_ratio
FROM balances
WHERE cost_balance >= 500 OR cost_balance <= -500
