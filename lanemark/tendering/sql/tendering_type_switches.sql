-- needs: tendering_lines
SELECT strftime(change_date, '%Y-%m') AS switch_month, from_type, to_type,
    count(*) AS switches, count(DISTINCT order_id) AS orders
FROM (
    SELECT *, ['OTHER', 'SPOT', 'NON_SPOT', 'BOTH'][1 + is_spot::INT + 2 * is_non_spot::INT] AS to_type,
        lag(to_type) OVER (PARTITION BY order_id ORDER BY change_date, change_time, change_description) AS from_type
    FROM tendering_lines
    WHERE change_date IS NOT NULL AND change_time IS NOT NULL
)
WHERE from_type != to_type
GROUP BY ALL
