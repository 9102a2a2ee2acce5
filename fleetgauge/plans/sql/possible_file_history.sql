-- The history row of every file with a name and a path, in any database.
SELECT server_id, database_id, database_name, file_id, f.file_name, type_desc AS file_type,
       physical_name AS file_location, state_desc AS current_state, is_read_only,
       current_size_mb, space_used_mb, percent_used, free_space_mb, percent_free, auto_growth,
       captured_at AS capture_date
FROM captured_files f
JOIN captured_databases USING (server_id, captured_at, database_id)
JOIN (SELECT DISTINCT * FROM master_files) USING (server_id, captured_at, database_id, file_id)
JOIN file_space USING (server_id, captured_at, database_id, file_id)
JOIN file_autogrowth USING (server_id, captured_at, database_id, file_id)
WHERE f.file_name IS NOT NULL AND physical_name IS NOT NULL
