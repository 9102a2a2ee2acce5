-- The name, statement and user counters of every captured index.
SELECT c.*, i.index_name, s.create_statement
FROM index_counters c
JOIN captured_indexes i USING (server_id, captured_at, database_id, object_id, index_id)
LEFT JOIN index_create_statements s USING (server_id, captured_at, database_id, object_id, index_id)
