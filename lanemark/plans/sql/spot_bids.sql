SELECT DISTINCT response.*, step_key, order_key
FROM tendering_responses AS response
JOIN tendering_requests USING (request_key)
JOIN tendering_steps USING (step_key)
WHERE step_type = 'SPOT' AND bid_amount > 0 AND award_status IN ('AWARDED', 'NOT_AWARDED')
