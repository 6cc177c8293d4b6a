-- needs: tendering_lines
SELECT * FROM tendering_lines
QUALIFY 1 = rank() OVER (
    PARTITION BY order_id ORDER BY change_date DESC NULLS FIRST, change_time DESC NULLS FIRST, change_description DESC
)
