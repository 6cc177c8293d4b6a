-- needs: eligible_orders
WITH spellings AS (
    SELECT location_id, location_name, count(*) AS uses
    FROM (
        SELECT source_location_id AS location_id, source_location_name AS location_name FROM eligible_orders
        UNION ALL
        SELECT destination_location_id, destination_location_name FROM eligible_orders
    )
    WHERE location_id IS NOT NULL AND location_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY location_id) AS name_count,
    first_value(location_name) OVER (PARTITION BY location_id ORDER BY uses DESC, location_name) AS main_name,
    location_name = main_name AS is_main
FROM spellings
QUALIFY name_count > 1
