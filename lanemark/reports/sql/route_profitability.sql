-- needs: route_totals
SELECT * FROM (
    SELECT 'BEST' AS side, row_number() OVER (ORDER BY total_balance DESC, route_key)::INT AS side_rank, *
    FROM route_totals
    UNION ALL
    SELECT 'WORST', row_number() OVER (ORDER BY total_balance, route_key)::INT, * FROM route_totals
)
WHERE side_rank <= 10
