-- Currently disabled or hypothetical indexes, and the captures between which they became so.
WITH lives AS (
    SELECT server_id, database_id, object_id, index_id, captured_at,
           max(captured_at) FILTER (NOT is_disabled AND NOT is_hypothetical)
               OVER (PARTITION BY server_id, database_id, object_id, index_id) AS last_enabled
    FROM user_table_indexes SEMI JOIN captured_databases USING (server_id, captured_at, database_id)
)
SELECT server_id, database_id, object_id, index_id, database_name, schema_name, table_name, d.index_name,
       is_disabled, is_hypothetical, last_enabled, dormant_since, drop_statement
FROM index_drop_statements d
SEMI JOIN newest_captures USING (server_id, captured_at)
JOIN captured_indexes USING (server_id, captured_at, database_id, object_id, index_id)
JOIN (SELECT * EXCLUDE (captured_at), min(captured_at) AS dormant_since
      FROM lives WHERE last_enabled IS NULL OR captured_at > last_enabled GROUP BY ALL)
    USING (server_id, database_id, object_id, index_id)
WHERE is_disabled OR is_hypothetical
