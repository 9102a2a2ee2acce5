-- The index history of the fleet load and of the load by request: the last observation of each identity and
-- uptime, described as by the first.
SELECT load_kind, server_id, database_id, database_name, schema_name, table_name, index_name, index_id,
       first(index_type) OVER checks AS index_type, first(partition_number) OVER checks AS partition_number,
       row_count, COLUMNS('^user_'), index_size_mb, count(*) OVER checks::INTEGER AS index_metrics_checks,
       COLUMNS('^last_user_'), COLUMNS('^system_'), COLUMNS('^last_system_'), COLUMNS('^(is|allow)_'),
       fill_factor, has_filter, filter_definition,
       min(captured_at) OVER checks AS date_initially_checked, captured_at AS date_last_checked, server_start_time,
       drop_statement, create_statement, index_hash
FROM (SELECT 'fleet' AS load_kind, * FROM index_observations UNION ALL SELECT 'request', * FROM requested_observations)
WINDOW checks AS (PARTITION BY load_kind, index_hash, server_start_time ORDER BY captured_at)
QUALIFY lead(captured_at) OVER checks IS NULL
