-- Each index's rates in each uptime, and its read rate against the uptime before.
WITH rates AS (
    SELECT server_id, database_id, schema_name, table_name, index_name, index_id, nameless_hash, server_start_time,
           last_check AS date_last_checked, reads AS read_count, writes AS write_count,
           greatest(epoch_us(last_check) - epoch_us(server_start_time), 0) / 86400e6 AS observed_days,
           reads / nullif(observed_days, 0) AS reads_per_day, writes / nullif(observed_days, 0) AS writes_per_day
    FROM uptime_usage
)
SELECT *, reads_per_day / nullif(lag(reads_per_day) OVER life, 0) AS read_ratio
FROM rates
WINDOW life AS (
    PARTITION BY server_id, database_id, schema_name, table_name, index_name, index_id, nameless_hash
    ORDER BY server_start_time)
