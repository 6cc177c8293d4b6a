-- needs: award_rounds
SELECT order_id, last_external_sequence,
    list_min([number FOR number IN fleet_sequences IF number > last_external_sequence]) AS first_internal_fleet_sequence
FROM award_rounds
WHERE first_internal_fleet_sequence IS NOT NULL
