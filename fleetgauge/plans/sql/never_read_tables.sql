-- Current user tables without a read in any capture.
WITH use AS (
    SELECT server_id, database_id, object_id, max(last_user_update) AS last_written,
           count(*) FILTER (user_seeks > 0 OR user_scans > 0 OR user_lookups > 0) AS reads_seen
    FROM index_usage SEMI JOIN server_info USING (server_id, captured_at)
    GROUP BY ALL
),
sightings AS (
    SELECT server_id, database_id, object_id, min(captured_at) AS first_seen
    FROM db_objects SEMI JOIN server_info USING (server_id, captured_at)
    GROUP BY ALL
)
SELECT server_id, database_id, object_id, schema_name, table_name, first_seen, last_written, secondary_indexes,
       row_count, ((base_pages + secondary_pages) * 0.0078125)::DECIMAL(18, 2) AS size_mb
FROM table_read_write_profile
JOIN sightings USING (server_id, database_id, object_id)
LEFT JOIN use USING (server_id, database_id, object_id)
WHERE coalesce(reads_seen, 0) = 0
