-- Reads and writes per index and week, against the week before.
WITH weeks AS (
    SELECT server_id, database_id, object_id, index_id, date_trunc('week', captured_at)::DATE AS week_start,
           sum(read_count)::BIGINT AS read_count, sum(write_count)::BIGINT AS write_count,
           sum(interval_days) AS covered_days, sum(read_count) / sum(interval_days) AS reads_per_day
    FROM index_usage_trend
    WHERE interval_days > 0
    GROUP BY ALL
)
SELECT w.*, w.reads_per_day / nullif(earlier.reads_per_day, 0) AS read_ratio
FROM weeks w
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) earlier
    USING (server_id, database_id, object_id, index_id, week_start)
