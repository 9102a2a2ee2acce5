-- The rows of each report per server, and the newest capture that they show.
SELECT report_name, server_id, count(*) AS report_rows, max(shown) AS newest_capture
FROM (
    SELECT 'index_usage_with_totals' AS report_name, server_id, date_last_checked AS shown FROM index_usage_with_totals
    UNION ALL SELECT 'active_index_metrics', server_id, date_last_checked FROM active_index_metrics
    UNION ALL SELECT 'active_index_details', server_id, date_last_checked FROM active_index_details
    UNION ALL SELECT 'rarely_used_indexes', server_id, date_last_checked FROM rarely_used_indexes
    UNION ALL SELECT 'index_scripts', server_id, NULL FROM index_scripts
    UNION ALL SELECT 'current_file_sizes', server_id, capture_date FROM current_file_sizes
)
GROUP BY ALL
