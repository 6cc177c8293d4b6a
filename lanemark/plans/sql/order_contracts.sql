-- needs: routed_orders
SELECT order_key, contract_rates.*
FROM routed_orders JOIN contract_rates USING (route_key)
WHERE execution = 'FLEET' AND rate_eur > 0 AND valid_from <= ship_date AND coalesce(ship_date < valid_to, true)
