-- Captured indexes on user tables, with their table's names.
SELECT i.*, schema_name, object_name AS table_name, is_ms_shipped
FROM captured_indexes i
JOIN (SELECT DISTINCT * FROM db_objects WHERE is_user_table) USING (server_id, captured_at, database_id, object_id)
