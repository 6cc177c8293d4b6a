-- needs: timed_headers
WITH saves AS (
    SELECT DISTINCT object_id, change_number, change_timestamp AS saved_at FROM timed_headers
    WHERE object_class = 'TRANSPORT_ORDER' AND change_timestamp IS NOT NULL
),
openings AS (
    SELECT object_id, saved_at AS burst_start FROM saves
    QUALIFY coalesce(epoch(saved_at - lag(saved_at) OVER (PARTITION BY object_id ORDER BY saved_at)) >= 1800, true)
)
SELECT saves.object_id, burst_start, max(saved_at) AS burst_end, count(*) AS edits
FROM saves ASOF JOIN openings ON saves.object_id = openings.object_id AND saved_at >= burst_start
GROUP BY ALL
HAVING edits >= 3
