-- needs: held_windows
SELECT * EXCLUDE (kind) FROM held_windows
WHERE kind = 'EXTERNAL'
QUALIFY start_timestamp = max(start_timestamp) OVER (PARTITION BY order_id)
