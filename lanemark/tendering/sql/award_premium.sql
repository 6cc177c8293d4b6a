-- needs: spot_bids, eligible_orders
WITH tenders AS (
    SELECT order_key, step_key,
        first(carrier_key ORDER BY bid_amount, carrier_key NULLS LAST) FILTER (award_status = 'AWARDED')
            AS awarded_carrier_key,
        min(bid_amount) FILTER (award_status = 'AWARDED') AS awarded_amount,
        first(carrier_key ORDER BY bid_amount, carrier_key NULLS LAST) AS lowest_carrier_key,
        min(bid_amount) AS lowest_amount,
        list(bid_amount) AS amounts
    FROM spot_bids JOIN eligible_orders USING (order_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (amounts), (awarded_amount - lowest_amount)::DECIMAL(18, 2) AS premium,
    len([amount FOR amount IN amounts IF amount < awarded_amount]) AS cheaper_bids
FROM tenders
WHERE awarded_amount > lowest_amount
