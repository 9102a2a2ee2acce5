-- Current files that never were half full, and need under half their size at their peak and in ninety days.
SELECT server_id, database_id, file_id, current_size_mb, peak_used_mb,
       greatest(peak_used_mb::DOUBLE, space_used_mb + 90 * used_mb_per_day) AS needed_mb,
       current_size_mb - needed_mb AS spare_mb
FROM file_capacity_forecast
JOIN (SELECT server_id, database_id, file_id, max(space_used_mb) AS peak_used_mb FROM file_history
      GROUP BY ALL HAVING max(percent_used) < 50) USING (server_id, database_id, file_id)
SEMI JOIN (SELECT server_id, captured_at AS capture_date FROM newest_captures) USING (server_id, capture_date)
WHERE needed_mb < current_size_mb::DOUBLE / 2
