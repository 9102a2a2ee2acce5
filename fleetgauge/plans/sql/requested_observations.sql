-- The observations of the databases and index types that requests name.
SELECT * FROM possible_observations o
SEMI JOIN resolve_index_types r
    ON r.server_id = o.server_id AND lower(r.database_name) = lower(o.database_name) AND r.index_type = o.index_type
QUALIFY object_id = min(object_id) OVER (PARTITION BY index_hash, captured_at)
