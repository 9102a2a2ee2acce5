-- The source rows of the fleet loads that break a not-null rule.
SELECT 'index' AS history_name, server_id, captured_at, database_id, object_id, index_id, NULL::BIGINT AS file_id,
       'schema_name' AS null_columns
FROM user_table_indexes JOIN database_worklist USING (server_id, captured_at, database_id)
WHERE index_position IS NOT NULL AND schema_name IS NULL
    AND type_desc IN ('HEAP', 'CLUSTERED', 'NONCLUSTERED', 'CLUSTERED COLUMNSTORE', 'NONCLUSTERED COLUMNSTORE')
UNION
SELECT 'file', server_id, captured_at, database_id, NULL, NULL, file_id,
       concat_ws(',', if(file_name IS NULL, 'file_name', NULL), if(physical_name IS NULL, 'file_location', NULL))
FROM captured_files
JOIN database_worklist USING (server_id, captured_at, database_id)
JOIN master_files USING (server_id, captured_at, database_id, file_id)
WHERE file_name IS NULL OR physical_name IS NULL
