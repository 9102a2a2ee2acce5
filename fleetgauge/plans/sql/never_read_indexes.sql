-- Current droppable indexes without a read in any capture.
WITH lives AS (
    SELECT server_id, database_id, object_id, index_id, min(captured_at) AS first_seen, count(*) AS captures,
           count(DISTINCT server_start_time) AS uptimes, sum(write_count)::BIGINT AS lifetime_writes
    FROM index_usage_trend JOIN complete_captures USING (server_id, captured_at)
    GROUP BY ALL
),
reads AS (
    SELECT * FROM index_usage SEMI JOIN server_info USING (server_id, captured_at)
    WHERE user_seeks > 0 OR user_scans > 0 OR user_lookups > 0
)
SELECT server_id, database_id, object_id, index_id, index_name, is_unique,
       first_seen, captures, uptimes, lifetime_writes
FROM captured_indexes
JOIN newest_captures USING (server_id, captured_at)
JOIN lives USING (server_id, database_id, object_id, index_id)
ANTI JOIN reads USING (server_id, database_id, object_id, index_id)
WHERE index_id > 1 AND NOT is_primary_key AND NOT is_disabled AND NOT is_hypothetical
