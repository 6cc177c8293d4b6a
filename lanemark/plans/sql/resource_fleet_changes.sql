-- needs: order_change_events
SELECT * FROM order_change_events
WHERE field_name = 'RESOURCE_ID' AND regexp_matches(lower(new_value), '(?s)internal.fleet.pattern.0[123]')
