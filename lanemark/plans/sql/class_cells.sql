-- needs: classified_charges
-- The rounded rate is worked out in whole ten-thousandths, because DuckDB divides decimals as doubles.
SELECT COLUMNS('^(source|destination)_location_'), ship_month, unloading_stop_count, rate_class,
    avg(target_amount_eur) AS avg_rate_cost,
    count(DISTINCT freight_order_number) AS order_count,
    count(target_amount_eur) AS charge_count,
    list(DISTINCT freight_order_number).list_sort().array_to_string(', ') AS order_list,
    round(((sum(target_amount_eur) * 10000)::HUGEINT // nullif(count(target_amount_eur), 0))::DECIMAL(30, 0) * 0.0001, 2)
        ::DECIMAL(28, 2) AS rounded_rate
FROM classified_charges
GROUP BY ALL
