-- needs: paired_changes
SELECT DISTINCT * EXCLUDE (change_timestamp) FROM paired_changes WHERE change_timestamp IS NULL
