-- Current files that would have under ten percent free in thirty days.
SELECT server_id, database_id, file_id, f.current_size_mb, f.space_used_mb + 30 * used_mb_per_day AS projected_used_mb,
       projected_used_mb / 0.9 AS target_size_mb,
       greatest((0.9 * f.current_size_mb - f.space_used_mb) / used_mb_per_day, 0) AS days_until_low, auto_growth
FROM file_capacity_forecast f
JOIN file_history USING (server_id, database_id, file_id, capture_date)
SEMI JOIN (SELECT server_id, captured_at AS capture_date FROM newest_captures) USING (server_id, capture_date)
WHERE used_mb_per_day > 0 AND target_size_mb > f.current_size_mb
