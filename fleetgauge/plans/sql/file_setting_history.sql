-- Runs of equal settings of each file.
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, database_id, file_id ORDER BY capture_date)
              - row_number() OVER (
                  PARTITION BY server_id, database_id, file_id, file_name, file_location, is_read_only, auto_growth
                  ORDER BY capture_date) AS run
    FROM file_history
)
SELECT server_id, database_id, file_id, row_number() OVER series::INTEGER AS version_number,
       file_name, file_location, is_read_only, auto_growth, min(capture_date) AS valid_from,
       lead(min(capture_date)) OVER series AS valid_to, max(capture_date) AS last_seen
FROM marked
GROUP BY server_id, database_id, file_id, file_name, file_location, is_read_only, auto_growth, run
WINDOW series AS (PARTITION BY server_id, database_id, file_id ORDER BY min(capture_date))
