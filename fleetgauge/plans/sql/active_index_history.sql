-- The history rows of enabled indexes in each server's current uptime.
SELECT * FROM index_history SEMI JOIN newest_captures USING (server_id, server_start_time)
WHERE NOT is_disabled AND NOT is_hypothetical
