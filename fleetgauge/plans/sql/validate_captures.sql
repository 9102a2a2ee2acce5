-- Distinct rows without a partner, per capture and check.
SELECT server_id, captured_at, check_name, count(*) AS bad_rows
FROM (
    SELECT DISTINCT *, 'incomplete_capture' AS check_name
    FROM server_databases ANTI JOIN server_info USING (server_id, captured_at)
    UNION ALL BY NAME SELECT DISTINCT *, 'object_without_database' AS check_name
    FROM db_objects ANTI JOIN server_databases USING (server_id, captured_at, database_id)
    UNION ALL BY NAME SELECT DISTINCT *, 'index_without_object' AS check_name
    FROM db_indexes ANTI JOIN db_objects USING (server_id, captured_at, database_id, object_id)
    UNION ALL BY NAME SELECT DISTINCT *, 'usage_without_index' AS check_name
    FROM index_usage ANTI JOIN db_indexes USING (server_id, captured_at, database_id, object_id, index_id)
    UNION ALL BY NAME SELECT DISTINCT *, 'partition_without_index' AS check_name
    FROM index_partitions ANTI JOIN db_indexes USING (server_id, captured_at, database_id, object_id, index_id)
    UNION ALL BY NAME SELECT DISTINCT *, 'member_without_column' AS check_name
    FROM index_columns ANTI JOIN table_columns USING (server_id, captured_at, database_id, object_id, column_id)
    UNION ALL BY NAME SELECT DISTINCT *, 'file_without_database' AS check_name
    FROM database_files ANTI JOIN server_databases USING (server_id, captured_at, database_id)
    UNION ALL BY NAME SELECT DISTINCT *, 'file_without_path' AS check_name
    FROM database_files ANTI JOIN master_files USING (server_id, captured_at, database_id, file_id)
)
GROUP BY ALL
