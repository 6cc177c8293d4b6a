-- needs: fleet_orders
SELECT DISTINCT order_id, carrier_id, tender_sequence_number
FROM (FROM tendering_responses WHERE award_status = 'AWARDED')
JOIN (SELECT request_key, step_key FROM tendering_requests) USING (request_key)
JOIN tendering_steps USING (step_key)
JOIN tendering_process USING (tendering_key)
JOIN fleet_orders USING (order_key)
LEFT JOIN carrier_master USING (carrier_key)
