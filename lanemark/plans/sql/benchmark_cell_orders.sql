-- needs: classified_charges
SELECT COLUMNS('^(source|destination)_location_'), ship_month, unloading_stop_count, rate_class, freight_order_number,
    sum(target_amount_eur) AS billed_eur, count(target_amount_eur) AS charge_count
FROM classified_charges
GROUP BY ALL
