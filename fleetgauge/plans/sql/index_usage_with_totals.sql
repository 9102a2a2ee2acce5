-- Each identity's latest uptime beside its totals.
SELECT server_id, database_name, schema_name, table_name, index_name, index_type, row_count, index_size_mb,
       COLUMNS('^user_'), index_metrics_checks, server_start_time,
       sum(COLUMNS('^user_.*|index_metrics_checks')) OVER identity::BIGINT AS 'total_\0',
       min(date_initially_checked) OVER identity AS date_initially_checked,
       max(date_last_checked) OVER identity AS date_last_checked,
       is_disabled, is_hypothetical, drop_statement, create_statement
FROM index_history
WINDOW identity AS (PARTITION BY index_hash)
QUALIFY server_start_time = max(server_start_time) OVER identity
