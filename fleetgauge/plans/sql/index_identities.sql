-- Each digest with the fields of its earliest observation.
SELECT index_hash, server_id, database_id, o.database_name, schema_name, table_name, index_name, index_id,
       coalesce(partition_number, 0) AS partition_number, last_restored,
       min(captured_at) OVER identity AS first_seen, max(captured_at) OVER identity AS last_seen
FROM index_observations o
JOIN database_last_restore USING (server_id, captured_at, database_id)
WINDOW identity AS (PARTITION BY index_hash)
QUALIFY captured_at = first_seen
