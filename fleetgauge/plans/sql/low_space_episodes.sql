-- Low readings, grouped by the next reading that is not low.
WITH ahead AS (
    SELECT *, min({'time': capture_date, 'size': current_size_mb}) FILTER (percent_free >= 10) OVER (
        PARTITION BY server_id, database_id, file_id ORDER BY capture_date DESC) AS relief
    FROM file_history
)
SELECT server_id, database_id, file_id, min(capture_date) AS started_at, max(capture_date) AS last_low_at,
       relief['time'] AS ended_at, count(*) AS captures, min(percent_free) AS min_percent_free,
       CASE WHEN relief IS NULL THEN 'open'
            WHEN relief['size'] > last(current_size_mb ORDER BY capture_date) THEN 'grown' ELSE 'freed' END AS outcome
FROM ahead
WHERE percent_free < 10
GROUP BY server_id, database_id, file_id, relief
