-- needs: fleet_orders, latest_tendering_type
SELECT order_key, order_id, tender_type, if(lower(tender_type) = 'spot', 'SPOT', 'NON_SPOT') AS entered_class,
    if(is_spot, 'SPOT', 'NON_SPOT') AS logged_class, change_description
FROM fleet_orders JOIN latest_tendering_type USING (order_id)
WHERE is_spot != is_non_spot AND entered_class != logged_class
