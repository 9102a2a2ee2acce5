-- The use of each droppable index over all its copies in the newest captures.
SELECT schema_name, table_name, index_name, count(*) AS copies,
       count(*) FILTER (reads = 0 OR 4 * reads < user_updates) AS rarely_used_copies,
       sum(reads)::BIGINT AS read_count, sum(user_updates)::BIGINT AS write_count,
       CASE rarely_used_copies WHEN 0 THEN 'nowhere' WHEN copies THEN 'everywhere' ELSE 'somewhere' END AS rarely_used
FROM user_table_indexes
SEMI JOIN newest_captures USING (server_id, captured_at)
JOIN (SELECT *, user_seeks + user_scans + user_lookups AS reads FROM index_counters)
    USING (server_id, captured_at, database_id, object_id, index_id)
WHERE index_id > 1 AND NOT is_primary_key AND NOT is_disabled AND NOT is_hypothetical
    AND schema_name || table_name || index_name IS NOT NULL
GROUP BY schema_name, table_name, index_name
HAVING copies > 1
