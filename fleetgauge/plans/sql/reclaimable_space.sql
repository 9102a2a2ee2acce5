-- The rarely used indexes of each database beside its data files, in the newest captures.
WITH candidates AS (
    SELECT *, user_seeks + user_scans + user_lookups AS reads,
           row_number() OVER (PARTITION BY server_id, database_id, object_id, index_id) = 1 AS is_first_partition
    FROM index_observations SEMI JOIN newest_captures USING (server_id, captured_at)
    WHERE index_id > 1 AND NOT is_primary_key AND NOT is_disabled AND NOT is_hypothetical
        AND (reads = 0 OR 4 * reads < user_updates)
),
savings AS (
    SELECT server_id, database_id, database_name, count(*) FILTER (is_first_partition) AS index_count,
           sum(user_updates) FILTER (is_first_partition)::BIGINT AS saved_updates,
           sum(index_size_mb)::DECIMAL(18, 2) AS reclaimable_mb
    FROM candidates
    GROUP BY ALL
)
SELECT savings.*, used_mb AS data_used_mb, free_mb AS data_free_mb,
       if(used_mb > 0, reclaimable_mb::DOUBLE / used_mb, NULL) AS share_of_used
FROM savings LEFT JOIN (SELECT * FROM storage_rollup WHERE file_type = 'ROWS') USING (server_id, database_id)
