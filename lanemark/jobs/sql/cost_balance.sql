-- needs: balances
SELECT order_key, order_id, route_key, ship_date, is_spot, df_cost_corrected,
    cost_balance_source_key, is_fallback, alternative_cost, cost_balance, cost_overrun
FROM balances
