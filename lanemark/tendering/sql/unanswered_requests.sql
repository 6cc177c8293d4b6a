SELECT request_key, order_key, carrier_internal_id, sent_at,
    min(responded_at) FILTER (responded_at > sent_at + INTERVAL 2 HOUR) AS first_late_response
FROM tendering_requests LEFT JOIN tendering_responses USING (request_key)
WHERE sent_at IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (responded_at BETWEEN sent_at AND sent_at + INTERVAL 2 HOUR) = 0
