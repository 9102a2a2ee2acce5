-- The CREATE statement of each index name in each capture that has one.
SELECT DISTINCT ON (server_id, captured_at, database_id, schema_name, table_name, index_name) *
FROM index_create_statements
WHERE create_statement IS NOT NULL
ORDER BY object_id, index_id
