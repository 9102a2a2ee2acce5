-- The observation of every index partition, in any database and of any type.
SELECT server_id, captured_at, database_id, object_id, index_id, partition_number,
       r.database_name, i.schema_name, i.table_name, i.index_name, type_desc AS index_type, row_count, index_size_mb,
       coalesce(COLUMNS('^user_.*s$'), 0) AS '\0', COLUMNS('^last_user_'),
       coalesce(COLUMNS('^system_.*s$'), 0) AS '\0', COLUMNS('^last_system_'),
       is_unique, is_unique_constraint, is_primary_key, is_disabled, is_hypothetical, allow_row_locks, allow_page_locks,
       fill_factor, has_filter, filter_definition, server_start_time, drop_statement, create_statement,
       sha1(concat_ws(chr(31), server_id, database_id, r.database_name, i.schema_name, coalesce(i.table_name, chr(30)),
                      index_id, coalesce(i.index_name, chr(30)), coalesce(create_statement, 'NA'),
                      coalesce(partition_number, 0), strftime(last_restored, '%Y-%m-%d %H:%M:%S.%f'))) AS index_hash
FROM user_table_indexes i
JOIN complete_captures USING (server_id, captured_at)
JOIN database_last_restore r USING (server_id, captured_at, database_id)
JOIN index_partition_sizes USING (server_id, captured_at, database_id, object_id, index_id)
JOIN index_drop_statements USING (server_id, captured_at, database_id, object_id, index_id)
LEFT JOIN index_create_statements USING (server_id, captured_at, database_id, object_id, index_id)
LEFT JOIN (SELECT DISTINCT * FROM index_usage) USING (server_id, captured_at, database_id, object_id, index_id)
WHERE i.schema_name IS NOT NULL
