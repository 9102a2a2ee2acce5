-- The keys and includes of each enabled rowstore index in the newest captures.
SELECT server_id, database_id, object_id, index_id, index_name, type_code, is_unique, is_primary_key, filter_definition,
       list([column_id, if(is_descending_key, 1, 0)] ORDER BY key_ordinal, index_column_id)
           FILTER (NOT is_included_column AND key_ordinal > 0) AS keys,
       coalesce(list(DISTINCT column_id ORDER BY column_id) FILTER (is_included_column), []) AS includes,
       list(column_id) FILTER (is_included_column OR (NOT is_included_column AND key_ordinal > 0)) AS held
FROM captured_indexes
SEMI JOIN newest_captures USING (server_id, captured_at)
JOIN (SELECT DISTINCT * FROM index_columns) USING (server_id, captured_at, database_id, object_id, index_id)
WHERE type_code IN (1, 2) AND NOT is_disabled AND NOT is_hypothetical
GROUP BY ALL
HAVING len(keys) > 0
