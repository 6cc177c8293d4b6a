-- needs: balances
SELECT filter_mask,
    if(filter_mask[1] = '1', operating_region, NULL) AS operating_region,
    if(filter_mask[2] = '1', ship_year, NULL) AS ship_year,
    if(filter_mask[3] = '1', is_spot, NULL) AS is_spot,
    if(filter_mask[4] = '1', service_request, NULL) AS service_request,
    count(*) AS orders, count(cost_balance) AS compared_orders, count(DISTINCT route_key) AS routes,
    sum(cost_balance) AS total_balance
FROM (SELECT *, format('{:04b}', unnest(range(16))) AS filter_mask FROM balances LEFT JOIN dim_route USING (route_key))
GROUP BY ALL
