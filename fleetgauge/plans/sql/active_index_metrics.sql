-- The usage of active indexes.
SELECT server_id, database_id, database_name, schema_name, table_name, index_name, index_type,
       COLUMNS('^(last_)?(user|system)_'),
       index_metrics_checks, COLUMNS('^date_'), server_start_time, drop_statement, create_statement
FROM active_index_history
