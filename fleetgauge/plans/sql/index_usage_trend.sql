-- Reads and writes from capture to capture. Rates are compared exactly, as fractions.
WITH intervals AS (
    SELECT *,
           user_seeks - if(previous_user_seeks <= user_seeks, previous_user_seeks, 0)
           + user_scans - if(previous_user_scans <= user_scans, previous_user_scans, 0)
           + user_lookups - if(previous_user_lookups <= user_lookups, previous_user_lookups, 0) AS read_count,
           user_updates - if(previous_user_updates <= user_updates, previous_user_updates, 0) AS write_count,
           epoch_us(captured_at) - epoch_us(coalesce(previous_captured_at, server_start_time)) AS micros,
           if(micros > 0, micros::HUGEINT, NULL) AS span
    FROM counter_steps
)
SELECT server_id, database_id, object_id, index_id, captured_at, read_count, write_count,
       micros / 86400e6 AS interval_days,
       read_count / (span / 86400e6) AS reads_per_day, write_count / (span / 86400e6) AS writes_per_day,
       ['down', 'flat', 'up'][2 + sign(read_count * lag(span) OVER series - lag(read_count) OVER series * span)]
           AS read_trend,
       ['down', 'flat', 'up'][2 + sign(write_count * lag(span) OVER series - lag(write_count) OVER series * span)]
           AS write_trend
FROM intervals
WINDOW series AS (PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at)
