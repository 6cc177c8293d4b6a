-- needs: fleet_orders, order_contracts
SELECT order_key, count(contract_key) AS contracts_in_force, min(rate_eur) AS cheapest_rate,
    first(carrier_key ORDER BY rate_eur, carrier_key) AS carrier_key,
    (min(rate_eur)::DECIMAL(27, 2) - coalesce(df_cost_corrected, 0))::DECIMAL(28, 2) AS baseline_balance
FROM fleet_orders LEFT JOIN order_contracts USING (order_key)
GROUP BY order_key, df_cost_corrected
