-- needs: order_change_events
SELECT written, try_cast(trim(written, ' ') AS DECIMAL(28, 10))::DECIMAL(33, 10) AS number
FROM (SELECT old_value AS written FROM order_change_events UNION SELECT new_value FROM order_change_events)
WHERE regexp_full_match(written, ' *[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+]?[0-9]+)? *')
