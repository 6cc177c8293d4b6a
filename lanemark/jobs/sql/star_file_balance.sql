-- needs: balanced_facts
WITH carriers AS (SELECT DISTINCT ON (carrier_id) * FROM carrier_master ORDER BY carrier_key)
SELECT order_key, strftime(ship_date, '%Y-%m') AS year_month, week(ship_date)::INT AS iso_week,
    nullif(lane_city, '') AS lane_city, nullif(operating_region, '') AS operating_region,
    nullif(carrier_name, '') AS carrier_name,
    -- The names of the six rules.
    ['Earlier Assigned', 'Lowest Bid', 'Spot Rate', 'Non-Spot Rate', 'Rank 1 Carrier', 'No Comparison']
        [cost_balance_source_key] AS cost_balance_source,
    is_fallback, df_cost_corrected, alternative_cost, cost_balance
FROM balanced_facts
LEFT JOIN dim_route USING (route_key)
LEFT JOIN carriers ON carrier_id = earlier_assigned_carrier_id
WHERE grain = 'route_month'
