-- needs: balances
SELECT order_key, is_spot, earlier_assigned_cost, lowest_spot_bid, avg_spot_rate_cost, avg_non_spot_rate_cost,
    rank_1_carrier_cost, cost_balance_source_key, alternative_cost
FROM balances
