-- The structure of active indexes.
SELECT server_id, database_id, database_name, schema_name, table_name, index_name, index_id, index_type,
       partition_number, row_count, index_size_mb, COLUMNS('^(is|allow)_'), fill_factor, has_filter, filter_definition,
       index_metrics_checks, COLUMNS('^date_'), server_start_time, drop_statement, create_statement
FROM active_index_history
