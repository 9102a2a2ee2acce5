-- The size of each volume's files at its first and last capture.
WITH totals AS (
    SELECT server_id, capture_date,
           CASE WHEN path[1] BETWEEN 'a' AND 'z' AND path[2] = ':' THEN path[:2]
                WHEN path[:2] = '\\' THEN array_to_string(string_split(path, '\')[:4], '\')
                WHEN path[1] = '/' THEN array_to_string(string_split(path, '/')[:2], '/')
                ELSE 'other' END AS volume,
           count(*) AS files, sum(coalesce(current_size_mb, 0))::DECIMAL(18, 2) AS size_mb
    FROM (SELECT *, lower(file_location) AS path FROM file_history)
    GROUP BY ALL
)
SELECT server_id, volume, min(capture_date) AS first_capture, max(capture_date) AS last_capture,
       arg_max(files, capture_date) AS file_count,
       arg_min(size_mb, capture_date) AS first_size_mb, arg_max(size_mb, capture_date) AS last_size_mb,
       (last_size_mb - first_size_mb) / nullif((epoch_us(last_capture) - epoch_us(first_capture)) / 86400e6, 0)
           AS mb_per_day
FROM totals
GROUP BY server_id, volume
