-- needs: balances
WITH loss_months AS (
    SELECT route_key, date_trunc('month', ship_date) AS month, count(cost_balance) AS orders, sum(cost_balance) AS balance
    FROM balances
    WHERE route_key IS NOT NULL AND ship_date IS NOT NULL
    GROUP BY ALL
    HAVING balance < 0
),
openings AS (
    SELECT route_key, month AS opening FROM loss_months
    EXCEPT SELECT route_key, month + INTERVAL 1 MONTH FROM loss_months
)
SELECT loss_months.route_key, strftime(opening, '%Y-%m') AS first_month, strftime(max(month), '%Y-%m') AS last_month,
    count(*)::INT AS months, sum(orders)::BIGINT AS compared_orders, sum(balance) AS total_balance,
    strftime(first(month ORDER BY balance, month), '%Y-%m') AS worst_month
FROM loss_months ASOF JOIN openings ON loss_months.route_key = openings.route_key AND month >= opening
GROUP BY ALL
HAVING months >= 2
