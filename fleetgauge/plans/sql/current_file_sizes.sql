-- The last history row of each file, formatted.
SELECT server_id, database_name, file_name, file_type, current_size_mb || ' MB' AS current_size,
       space_used_mb || ' MB' AS space_used, percent_used || '%' AS percent_used, free_space_mb || ' MB' AS free_space,
       percent_free || '%' AS percent_free, auto_growth, capture_date
FROM file_history
QUALIFY capture_date = max(capture_date) OVER (PARTITION BY server_id, database_id, file_id)
