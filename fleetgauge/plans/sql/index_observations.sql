-- The observations of the default index types in online user databases.
SELECT * FROM possible_observations
SEMI JOIN (SELECT * FROM database_worklist WHERE index_position IS NOT NULL) USING (server_id, captured_at, database_id)
WHERE index_type IN ('HEAP', 'CLUSTERED', 'NONCLUSTERED', 'CLUSTERED COLUMNSTORE', 'NONCLUSTERED COLUMNSTORE')
QUALIFY object_id = min(object_id) OVER (PARTITION BY index_hash, captured_at)
