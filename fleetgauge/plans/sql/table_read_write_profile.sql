-- The use and pages of each user table's indexes in the newest captures.
WITH sizes AS (
    SELECT server_id, captured_at, database_id, object_id, index_id,
           sum(row_count) AS index_rows, sum(used_page_count) AS pages
    FROM (SELECT DISTINCT * FROM index_partitions)
    GROUP BY ALL
)
SELECT server_id, database_id, object_id, schema_name, table_name, bool_or(index_id = 0) AS is_heap,
       count(*) FILTER (index_id > 1) AS secondary_indexes, sum(COLUMNS('^user_.*s$'))::BIGINT AS '\0',
       coalesce(sum(user_updates) FILTER (index_id > 1), 0)::BIGINT AS secondary_updates,
       coalesce(sum(index_rows) FILTER (index_id < 2), 0)::BIGINT AS row_count,
       coalesce(sum(pages) FILTER (index_id < 2), 0)::BIGINT AS base_pages,
       coalesce(sum(pages) FILTER (index_id > 1), 0)::BIGINT AS secondary_pages
FROM user_table_indexes
SEMI JOIN newest_captures USING (server_id, captured_at)
JOIN index_counters USING (server_id, captured_at, database_id, object_id, index_id)
LEFT JOIN sizes USING (server_id, captured_at, database_id, object_id, index_id)
GROUP BY ALL
