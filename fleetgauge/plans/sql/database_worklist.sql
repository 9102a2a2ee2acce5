-- The place of each online database in the file load and in the index load.
SELECT server_id, captured_at, database_id, database_name,
       row_number() OVER (
           PARTITION BY server_id, captured_at ORDER BY lower(database_name), database_id)::INTEGER AS file_position,
       CASE WHEN database_id > 4 THEN row_number() OVER (
           PARTITION BY server_id, captured_at, database_id > 4 ORDER BY lower(database_name), database_id)
       END::INTEGER AS index_position
FROM captured_databases
WHERE state_code = 0 AND source_database_id IS NULL
