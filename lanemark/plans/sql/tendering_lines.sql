-- needs: eligible_orders
SELECT DISTINCT order_id, change_date, change_time, change_description,
    regexp_matches(change_description, '(?s)TENDERING TYPE : SPOT.(BID|FORWARD)') AS is_spot,
    regexp_matches(change_description, '(?s)TENDERING TYPE : CONTRACT.(PRIMARY|BACKUP)') AS is_non_spot
FROM transport_order_change_log JOIN eligible_orders ON parent_key = order_node_key
WHERE contains(change_description, 'TENDERING TYPE : ')
