-- All pairs of a table's indexes in which the second covers the first.
SELECT server_id, database_id, object_id, a.index_id, b.index_id AS covering_index_id,
       a.index_name, b.index_name AS covering_index_name, (len(b.keys) - len(a.keys))::INTEGER AS extra_keys
FROM index_shapes a JOIN index_shapes b USING (server_id, database_id, object_id)
WHERE a.type_code = 2 AND NOT a.is_unique AND a.keys = b.keys[:len(a.keys)] AND list_has_all(b.held, a.includes)
    AND a.filter_definition IS NOT DISTINCT FROM b.filter_definition
    AND NOT (a.keys = b.keys AND a.includes = b.includes)
