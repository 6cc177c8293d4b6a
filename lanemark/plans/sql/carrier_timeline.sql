-- needs: held_windows
SELECT * EXCLUDE (kind),
    (kind = 'BLANK')::INT AS is_blank_carrier,
    (kind = 'NAMED')::INT AS is_internal_fleet_by_pattern,
    (kind = 'PROVEN')::INT AS is_internal_fleet_by_resource,
    (kind IN ('NAMED', 'PROVEN'))::INT AS is_internal_fleet,
    (kind = 'EXTERNAL')::INT AS is_valid_external_carrier
FROM held_windows
