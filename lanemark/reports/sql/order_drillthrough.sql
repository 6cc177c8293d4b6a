-- needs: drillthrough, route_totals
SELECT * FROM drillthrough
JOIN (
    SELECT DISTINCT ON (operating_region) route_key, total_balance AS route_balance
    FROM route_totals ORDER BY total_balance, route_key
) USING (route_key)
