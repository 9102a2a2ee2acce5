-- The last statement of each index name that is absent from its database's last visit.
WITH present AS (
    SELECT * FROM captured_indexes QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id, database_id)
)
SELECT DISTINCT ON (server_id, database_id, object_id, index_name)
       server_id, database_id, object_id, index_name, schema_name, table_name, captured_at AS last_scripted,
       EXISTS (SELECT 1 FROM present p
               WHERE p.server_id = s.server_id AND p.database_id = s.database_id AND p.object_id = s.object_id)
           AS table_exists,
       create_statement
FROM index_create_statements s
ANTI JOIN present USING (server_id, database_id, object_id, index_name)
WHERE create_statement IS NOT NULL
ORDER BY captured_at DESC, index_id
