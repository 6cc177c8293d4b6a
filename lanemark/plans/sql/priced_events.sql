-- needs: order_change_events, written_numbers, eur_rates
SELECT event.*, (coalesce(eur_rate, 1) * 10000)::DECIMAL(5, 0) AS factor,
    (after.number * factor)::DECIMAL(34, 10) AS amount_eur,
    (before.number * factor)::DECIMAL(34, 10) AS previous_amount_eur
FROM order_change_events AS event
LEFT JOIN written_numbers AS before ON before.written = old_value
LEFT JOIN written_numbers AS after ON after.written = new_value
LEFT JOIN eur_rates ON currency = old_currency
