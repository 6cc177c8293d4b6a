-- needs: balances
SELECT earlier_assigned_carrier_id AS carrier_id, carrier_name, carrier_type,
    count(*) AS orders, count(*) FILTER (cost_balance < 0) AS cheaper_orders,
    sum(alternative_cost) AS total_alternative_cost, sum(cost_balance) AS total_balance,
    sum(greatest(cost_overrun, 0)) AS missed_saving,
    rank() OVER (ORDER BY missed_saving DESC)::INT AS opportunity_rank
FROM balances
LEFT JOIN (SELECT DISTINCT ON (carrier_id) * FROM carrier_master ORDER BY carrier_key) AS carrier
    ON carrier.carrier_id = earlier_assigned_carrier_id
WHERE cost_balance_source_key = 1
GROUP BY earlier_assigned_carrier_id, carrier_name, carrier_type
