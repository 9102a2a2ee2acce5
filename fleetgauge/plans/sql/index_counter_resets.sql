-- Counters that fell between two checks of one history row, and what they had reached.
WITH checks AS (
    SELECT *, lag(COLUMNS('^user_.*|captured_at')) OVER row_checks AS 'previous_\0'
    FROM index_observations
    WINDOW row_checks AS (PARTITION BY index_hash, server_start_time ORDER BY captured_at)
)
SELECT server_id, database_id, object_id, index_id, captured_at, previous_captured_at AS previous_capture,
       if(user_seeks < previous_user_seeks, previous_user_seeks, 0)
       + if(user_scans < previous_user_scans, previous_user_scans, 0)
       + if(user_lookups < previous_user_lookups, previous_user_lookups, 0) AS lost_reads,
       if(user_updates < previous_user_updates, previous_user_updates, 0) AS lost_writes
FROM checks
WHERE user_seeks < previous_user_seeks OR user_scans < previous_user_scans
    OR user_lookups < previous_user_lookups OR user_updates < previous_user_updates
QUALIFY row_number() OVER (
    PARTITION BY server_id, database_id, object_id, index_id, captured_at
    ORDER BY previous_captured_at DESC, index_hash) = 1
