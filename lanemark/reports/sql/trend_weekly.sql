-- needs: balances
WITH weeks AS (
    SELECT market_org, date_trunc('week', ship_date)::DATE AS week_start,
        isoyear(ship_date)::INT AS iso_year, week(ship_date)::INT AS iso_week,
        count(*) AS orders, count(cost_balance) AS compared_orders, sum(cost_balance) AS total_balance
    FROM balances
    WHERE ship_date IS NOT NULL
    GROUP BY ALL
)
SELECT weeks.*, sum(cost_balance) AS four_week_balance, avg(cost_balance) AS four_week_average
FROM weeks JOIN balances USING (market_org)
WHERE ship_date BETWEEN week_start - 21 AND week_start + 6
GROUP BY ALL
