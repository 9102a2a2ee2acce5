-- Each user table's last captured size against its first.
WITH sizes AS (
    SELECT server_id, database_id, object_id, captured_at,
           sum(row_count) FILTER (index_id < 2)::BIGINT AS row_count, sum(used_page_count)::BIGINT AS pages
    FROM (SELECT DISTINCT * FROM index_partitions) SEMI JOIN server_info USING (server_id, captured_at)
    GROUP BY ALL
),
names AS (
    SELECT DISTINCT ON (server_id, database_id, object_id) *
    FROM db_objects SEMI JOIN server_info USING (server_id, captured_at)
    WHERE is_user_table
    ORDER BY captured_at DESC
)
SELECT server_id, database_id, object_id, schema_name, object_name AS table_name,
       f.captured_at AS first_capture, l.captured_at AS last_capture, l.row_count,
       (l.pages * 0.0078125)::DECIMAL(18, 2) AS size_mb,
       (l.row_count - f.row_count) / nullif(epoch(last_capture - first_capture) / 86400, 0) AS rows_per_day,
       (l.pages - f.pages) / 128 / nullif(epoch(last_capture - first_capture) / 86400, 0) AS mb_per_day
FROM names
JOIN (SELECT DISTINCT ON (server_id, database_id, object_id) * FROM sizes ORDER BY captured_at) f
    USING (server_id, database_id, object_id)
JOIN (SELECT DISTINCT ON (server_id, database_id, object_id) * FROM sizes ORDER BY captured_at DESC) l
    USING (server_id, database_id, object_id)
