-- Reads on a table's base index in the seven days before and after each change to a secondary index.
WITH near AS (
    SELECT e.*, read_count, interval_days,
           b.captured_at >= e.captured_at - INTERVAL 7 DAY AND b.captured_at < e.captured_at AS is_before,
           b.captured_at > e.captured_at AND b.captured_at <= e.captured_at + INTERVAL 7 DAY AS is_after
    FROM index_lifecycle_events e
    LEFT JOIN (SELECT * FROM index_usage_trend WHERE index_id < 2 AND interval_days > 0) b
        USING (server_id, database_id, object_id)
    WHERE e.index_id > 1 AND event_type != 'renamed'
)
SELECT server_id, database_id, object_id, index_id, captured_at, event_type,
       count(*) FILTER (is_before) AS captures_before, count(*) FILTER (is_after) AS captures_after,
       sum(read_count) FILTER (is_before) / sum(interval_days) FILTER (is_before) AS base_reads_before,
       sum(read_count) FILTER (is_after) / sum(interval_days) FILTER (is_after) AS base_reads_after
FROM near
GROUP BY ALL
