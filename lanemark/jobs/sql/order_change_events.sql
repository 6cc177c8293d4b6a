-- needs: paired_changes
SELECT DISTINCT * EXCLUDE (change_date, change_time) FROM paired_changes WHERE change_timestamp IS NOT NULL
