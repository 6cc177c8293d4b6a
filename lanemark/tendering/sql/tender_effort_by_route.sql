-- needs: order_scope
WITH tender_rounds AS (
    SELECT route_key, order_key, tendering_key, count(DISTINCT request_key) AS asked,
        coalesce(bool_or(award_status = 'AWARDED'), false) AS is_awarded
    FROM order_scope
    JOIN tendering_process USING (order_key)
    LEFT JOIN tendering_steps USING (tendering_key)
    LEFT JOIN (SELECT request_key, step_key FROM tendering_requests) USING (step_key)
    LEFT JOIN tendering_responses USING (request_key)
    GROUP BY ALL
)
SELECT route_key, count(DISTINCT order_key) AS orders, count(*) AS rounds,
    count(*) FILTER (NOT is_awarded) AS failed_rounds, sum(asked)::BIGINT AS requests,
    count(DISTINCT order_key) FILTER (order_rounds > 1) AS retendered_orders,
    orders - count(DISTINCT order_key) FILTER (is_awarded) AS unawarded_orders,
    max(order_rounds) AS max_rounds, requests / nullif(rounds - failed_rounds, 0) AS requests_per_award
FROM (SELECT *, count(*) OVER (PARTITION BY order_key) AS order_rounds FROM tender_rounds)
GROUP BY route_key
