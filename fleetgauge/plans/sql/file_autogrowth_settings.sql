-- The latest autogrowth setting of each file.
SELECT * FROM file_autogrowth QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id, database_id, file_id)
