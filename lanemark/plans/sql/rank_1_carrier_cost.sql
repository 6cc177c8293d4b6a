-- needs: order_contracts
SELECT DISTINCT ON (order_key) order_key, contract_key, carrier_key, rate_eur AS rank_1_carrier_cost
FROM order_contracts
WHERE carrier_rank = 1
ORDER BY valid_from DESC, contract_key DESC
