-- Unread captures, grouped by the next capture with reads.
WITH ahead AS (
    SELECT *, min(captured_at) FILTER (read_count != 0) OVER (
        PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at DESC) AS next_read_at
    FROM index_usage_trend
)
SELECT server_id, database_id, object_id, index_id, min(captured_at) AS first_idle, max(captured_at) AS last_idle,
       count(*) AS captures, sum(write_count)::BIGINT AS write_count, next_read_at
FROM ahead
WHERE read_count = 0
GROUP BY ALL
HAVING captures >= 3
