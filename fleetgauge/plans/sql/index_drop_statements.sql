-- The DROP statement of each secondary index on a user table.
SELECT server_id, captured_at, database_id, object_id, index_id, database_name, schema_name, table_name, index_name,
       CASE WHEN index_id > 1 THEN format(
           'DROP INDEX [{}] ON [{}].[{}].[{}]', replace(index_name, ']', ']]'), replace(database_name, ']', ']]'),
           replace(schema_name, ']', ']]'), replace(table_name, ']', ']]'))
       END AS drop_statement
FROM user_table_indexes
JOIN captured_databases USING (server_id, captured_at, database_id)
