-- needs: latest_tendering_type
SELECT order_id FROM latest_tendering_type WHERE is_non_spot
