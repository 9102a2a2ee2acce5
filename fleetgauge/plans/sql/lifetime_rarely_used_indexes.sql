-- Current droppable indexes, watched for two weeks, with no reads in any uptime or more than four writes for each.
WITH lives AS (
    SELECT *, last_check AS captured_at, min(first_check) OVER life AS watched_since, count(*) OVER life AS uptimes,
           sum(reads) OVER life::BIGINT AS read_count, sum(writes) OVER life::BIGINT AS write_count
    FROM uptime_usage
    WINDOW life AS (PARTITION BY server_id, database_id, schema_name, table_name, index_name, index_id, nameless_hash)
)
SELECT server_id, database_id, schema_name, table_name, index_name, index_id, nameless_hash, database_name, is_unique,
       watched_since, uptimes, read_count, write_count, drop_statement
FROM lives
SEMI JOIN newest_captures USING (server_id, captured_at)
JOIN (SELECT index_hash, server_start_time, database_name, COLUMNS('^is_'), drop_statement FROM index_history)
    USING (index_hash, server_start_time)
WHERE index_id > 1 AND NOT is_primary_key AND NOT is_disabled AND NOT is_hypothetical
  AND captured_at >= watched_since + INTERVAL 14 DAY AND (read_count = 0 OR 4 * read_count < write_count)
