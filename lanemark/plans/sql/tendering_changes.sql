-- needs: tendering_lines
SELECT * EXCLUDE (is_spot, is_non_spot), rank() OVER newest_first AS recency_rank
FROM tendering_lines
WINDOW newest_first AS (
    PARTITION BY order_id ORDER BY change_date DESC NULLS FIRST, change_time DESC NULLS FIRST, change_description DESC
)
