-- Each file history row against the one before it.
SELECT server_id, database_id, file_id, capture_date, current_size_mb, space_used_mb,
       lag(capture_date) OVER series AS previous_capture,
       (current_size_mb - lag(current_size_mb) OVER series)::DECIMAL(18, 2) AS size_change_mb,
       (space_used_mb - lag(space_used_mb) OVER series)::DECIMAL(18, 2) AS used_change_mb,
       ['shrank', 'same', 'grew'][2 + sign(size_change_mb)] AS size_event
FROM file_history
WINDOW series AS (PARTITION BY server_id, database_id, file_id ORDER BY capture_date)
