-- The ordered key and included columns of each captured index.
WITH members AS (
    SELECT DISTINCT m.*, '[' || replace(column_name, ']', ']]') || ']' AS name
    FROM index_columns m JOIN table_columns USING (server_id, captured_at, database_id, object_id, column_id)
)
SELECT server_id, captured_at, database_id, object_id, index_id,
       string_agg(name || if(is_descending_key, ' DESC', ' ASC'), ', ' ORDER BY key_ordinal, index_column_id)
           FILTER (NOT is_included_column) AS key_columns,
       string_agg(name, ', ' ORDER BY key_ordinal, index_column_id) FILTER (is_included_column) AS included_columns
FROM user_table_indexes
LEFT JOIN members USING (server_id, captured_at, database_id, object_id, index_id)
WHERE type_code > 0 AND (NOT is_primary_key OR NOT is_unique_constraint)
GROUP BY ALL
