-- The spread of rows over each partitioned index in the newest captures.
WITH parts AS (
    SELECT server_id, database_id, object_id, index_id, partition_number,
           sum(coalesce(row_count, 0)) AS part_rows, list(data_compression) AS compressions
    FROM (SELECT DISTINCT * FROM index_partitions) SEMI JOIN newest_captures USING (server_id, captured_at)
    GROUP BY ALL
)
SELECT server_id, database_id, object_id, index_id, count(*) AS partition_count,
       count(*) FILTER (part_rows = 0) AS empty_partitions, sum(part_rows)::BIGINT AS row_count,
       first(partition_number ORDER BY part_rows DESC, partition_number) AS largest_partition,
       if(row_count > 0, max(part_rows) / row_count, NULL) AS largest_share,
       list_unique(flatten(list(compressions))) > 1 AS mixed_compression
FROM parts
GROUP BY server_id, database_id, object_id, index_id
HAVING partition_count > 1
