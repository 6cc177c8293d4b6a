WITH outcomes AS (
    SELECT request_key, carrier_internal_id, step_type, count(response.request_key) AS answers,
        list(award_status) AS statuses,
        min(epoch(responded_at - sent_at)) FILTER (responded_at >= sent_at) AS seconds
    FROM tendering_requests
    LEFT JOIN tendering_steps USING (step_key)
    LEFT JOIN tendering_responses AS response USING (request_key)
    GROUP BY ALL
)
SELECT carrier_internal_id, step_type, count(*) AS requests, count(*) FILTER (answers > 0) AS answered,
    count(*) FILTER (list_contains(statuses, 'REJECTED')) AS rejected,
    count(*) FILTER (list_contains(statuses, 'AWARDED')) AS awarded,
    awarded / requests AS win_rate, median(seconds) AS median_response_seconds
FROM outcomes
GROUP BY carrier_internal_id, step_type
