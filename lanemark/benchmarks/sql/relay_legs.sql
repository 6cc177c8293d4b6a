-- needs: routed_charges
SELECT route_key, source_location_id, destination_location_id,
    round(((sum(amount) * 10000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.0001, 2)::DECIMAL(28, 2) AS direct_cost
FROM routed_charges JOIN dim_route USING (route_key)
WHERE rate_class = 'NON_SPOT' AND amount IS NOT NULL AND year_month BETWEEN '2025-07' AND '2026-06'
GROUP BY ALL
HAVING direct_cost > 0
