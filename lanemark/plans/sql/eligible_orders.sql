SELECT *,
    CASE
        WHEN regexp_matches(transport_mode, '(?s)^(DF|DEDICATED).') OR regexp_matches(carrier_code, '(?s)^INTERNAL.')
            THEN 'FLEET'
        WHEN transport_mode IS NULL OR carrier_code IS NULL THEN 'UNKNOWN'
        ELSE 'OUTSIDE'
    END AS execution,
    strftime(ship_date, '%Y-%m') AS ship_month
FROM transport_orders
WHERE year(created_timestamp) BETWEEN 2023 AND 2026
    AND market_org IN ('MARKET_01', 'MARKET_02', 'MARKET_03')
    AND document_category IN ('TRANSPORT_ORDER', 'BOOKING_ORDER')
    AND document_type != 'EXCLUDED_TYPE' AND lifecycle_status != 'CANCELLED' AND order_id IS NOT NULL
