-- The ten most read and ten most written indexes of each server.
WITH totals AS (
    SELECT server_id, database_id, object_id, index_id, last(index_name ORDER BY captured_at) AS index_name,
           unnest(['reads', 'writes']) AS usage_kind, unnest([sum(read_count), sum(write_count)])::BIGINT AS total_count
    FROM index_usage_trend JOIN captured_indexes USING (server_id, captured_at, database_id, object_id, index_id)
    GROUP BY server_id, database_id, object_id, index_id
)
SELECT server_id, usage_kind,
       row_number() OVER (ranking ORDER BY total_count DESC, database_id, object_id, index_id)::INTEGER AS place,
       database_id, object_id, index_id, index_name, total_count,
       total_count / sum(total_count) OVER ranking AS server_share
FROM totals
WHERE total_count > 0
WINDOW ranking AS (PARTITION BY server_id, usage_kind)
QUALIFY place <= 10
