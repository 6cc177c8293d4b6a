SELECT freight_order_number, carrier_id, document_currency, charge_amount,
    count(*) AS row_count, count(DISTINCT posting) AS posting_count,
    min(created_timestamp) AS first_posted, max(created_timestamp) AS last_posted,
    (charge_amount::DECIMAL(38, 6) * 10000 * (posting_count - 1))::DECIMAL(38, 2) AS excess_local
FROM freight_order_charges AS posting
WHERE freight_order_number IS NOT NULL AND charge_amount != 0
GROUP BY freight_order_number, carrier_id, document_currency, charge_amount
HAVING row_count > 1
