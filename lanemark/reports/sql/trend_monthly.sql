-- needs: balances
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ship_date)), max(ship_date), INTERVAL 1 MONTH)) AS month
    FROM balances
),
totals AS (
    SELECT month, count(order_key) AS orders, count(cost_balance) AS compared_orders,
        coalesce(sum(cost_balance), 0) AS total_balance
    FROM months LEFT JOIN balances ON date_trunc('month', ship_date) = month
    GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS ship_month, orders, compared_orders, total_balance,
    total_balance - lag(total_balance, 1) OVER (ORDER BY month) AS change_on_previous_month,
    total_balance - lag(total_balance, 12) OVER (ORDER BY month) AS change_on_previous_year,
    sum(total_balance) OVER (PARTITION BY year(month) ORDER BY month) AS year_to_date_balance
FROM totals
