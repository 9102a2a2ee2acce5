-- Indexes of equal shape, other than the one to keep.
SELECT server_id, database_id, object_id, index_id, index_name,
       first(index_id) OVER copies AS keeper_index_id, first(index_name) OVER copies AS keeper_index_name
FROM index_shapes
WINDOW copies AS (
    PARTITION BY server_id, database_id, object_id, keys, includes, filter_definition
    ORDER BY is_primary_key IS TRUE DESC, is_unique IS TRUE DESC, index_id)
QUALIFY index_id != keeper_index_id
