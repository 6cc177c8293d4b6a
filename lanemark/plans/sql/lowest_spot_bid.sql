-- needs: spot_bids, eligible_orders
SELECT order_key, min(bid_amount) AS lowest_spot_bid,
    first(carrier_key ORDER BY bid_amount, carrier_key NULLS LAST) AS carrier_key, count(*) AS bid_count
FROM spot_bids JOIN eligible_orders USING (order_key)
GROUP BY order_key
