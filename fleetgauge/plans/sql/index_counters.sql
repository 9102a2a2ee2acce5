-- The user counters of every captured index, 0 without a usage row.
SELECT server_id, captured_at, database_id, object_id, index_id, server_start_time,
       coalesce(user_seeks, 0) AS user_seeks, coalesce(user_scans, 0) AS user_scans,
       coalesce(user_lookups, 0) AS user_lookups, coalesce(user_updates, 0) AS user_updates
FROM captured_indexes
JOIN complete_captures USING (server_id, captured_at)
LEFT JOIN (SELECT DISTINCT * FROM index_usage) USING (server_id, captured_at, database_id, object_id, index_id)
