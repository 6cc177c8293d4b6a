WITH at_close AS (
    WITH freight_order_charges AS (FROM freight_order_charges WHERE coalesce(created_timestamp < '2026-06-01', true)),
        change_header AS (FROM change_header WHERE loaded_at < '2026-06-01'),
        transport_order_change_log AS (FROM transport_order_change_log WHERE loaded_at < '2026-06-01')
    FROM ({{cost_balance}})
)
SELECT order_key, today.order_id, today.ship_date,
    at_close.cost_balance_source_key AS old_source_key, today.cost_balance_source_key AS new_source_key,
    at_close.cost_balance AS old_balance, today.cost_balance AS new_balance,
    (coalesce(new_balance, 0) - coalesce(old_balance, 0))::DECIMAL(28, 2) AS balance_change
FROM ({{cost_balance}}) AS today JOIN at_close USING (order_key)
WHERE today.ship_date < '2026-06-01' AND (old_source_key != new_source_key OR old_balance IS DISTINCT FROM new_balance)
