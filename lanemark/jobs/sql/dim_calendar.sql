-- needs: fleet_orders
WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(ship_date)), 1, 1), make_date(year(max(ship_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS day
    FROM fleet_orders
)
SELECT day AS calendar_date, year(day)::INT AS calendar_year, quarter(day)::INT AS calendar_quarter,
    month(day)::INT AS calendar_month, strftime(day, '%Y-%m') AS year_month,
    isoyear(day)::INT AS iso_year, week(day)::INT AS iso_week, isodow(day)::INT AS day_of_week,
    date_trunc('week', day)::DATE AS week_start,
    (SELECT count(*) FROM fleet_orders WHERE ship_date = day) AS fleet_orders
FROM days
