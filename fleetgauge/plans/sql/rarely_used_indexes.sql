-- Active secondary indexes with no reads, or with more than four writes for each.
SELECT server_id, database_id, database_name, schema_name, table_name, index_name, index_type,
       COLUMNS('^(last_)?user_'), row_count, index_size_mb,
       index_metrics_checks, COLUMNS('^date_'), server_start_time, drop_statement
FROM (SELECT *, user_seeks + user_scans + user_lookups AS reads FROM active_index_history)
WHERE index_id > 1 AND NOT is_primary_key AND (reads = 0 OR 4 * reads < user_updates)
