-- The rows and databases of each standing report, per server.
SELECT report_name, server_id, count(*) AS report_rows, count(DISTINCT database_name) AS database_count
FROM (
    SELECT 'index_usage_with_totals' AS report_name, server_id, database_name FROM index_usage_with_totals
    UNION ALL SELECT 'active_index_metrics', server_id, database_name FROM active_index_metrics
    UNION ALL SELECT 'active_index_details', server_id, database_name FROM active_index_details
    UNION ALL SELECT 'rarely_used_indexes', server_id, database_name FROM rarely_used_indexes
    UNION ALL SELECT 'index_scripts', server_id, database_name FROM index_scripts
    UNION ALL SELECT 'current_file_sizes', server_id, database_name FROM current_file_sizes
)
GROUP BY ALL
