-- needs: base_freight_charges, net_amount_changes
SELECT amount_source, currency, if(currency IN ('EUR', 'PLN', 'CHF', 'GBP'), 'CONVERTED', if_unknown) AS treatment,
    count(*) AS row_count, count(amount) AS valued_rows, count(DISTINCT order_id) AS order_count,
    round(sum(amount), 2) AS total_eur
FROM (
    SELECT 'CHARGE', 'DROPPED', freight_order_number, document_currency, target_amount_eur FROM base_freight_charges
    UNION ALL
    SELECT 'CHANGE', 'TAKEN_AS_EUR', order_id, source_currency, amount_eur FROM net_amount_changes
) AS amounts(amount_source, if_unknown, order_id, currency, amount)
GROUP BY ALL
