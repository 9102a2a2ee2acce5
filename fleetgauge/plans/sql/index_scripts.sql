-- The newest statements of each active index seen in the last five days.
SELECT DISTINCT ON (server_id, database_name, schema_name, table_name, index_name, index_type)
       server_id, database_name, schema_name, table_name, index_name, index_type, create_statement, drop_statement
FROM active_index_history
WHERE create_statement IS NOT NULL
  AND date_last_checked > (SELECT max(captured_at) FROM complete_captures) - INTERVAL 5 DAY
ORDER BY date_last_checked DESC, index_hash
