-- A time is readable if it parses and prints back as the same text.
SELECT * EXCLUDE (written, parsed),
    CASE WHEN year(parsed) > 0 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = written THEN parsed END AS change_timestamp
FROM (
    SELECT *, concat(change_date, ' ', change_time) AS written, try_strptime(written, '%Y-%m-%d %H:%M:%S') AS parsed
    FROM change_header
)
