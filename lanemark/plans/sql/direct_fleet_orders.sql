-- needs: eligible_orders
SELECT DISTINCT order_id FROM eligible_orders
WHERE order_key IN (
    SELECT order_key FROM tendering_requests WHERE carrier_internal_id IN ('INTERNAL_FLEET_01', 'INTERNAL_FLEET_02')
)
