-- The storage options of each scriptable index. format() gives null if any argument is null.
WITH first_partitions AS (
    SELECT DISTINCT ON (server_id, captured_at, database_id, object_id, index_id) *
    FROM index_partitions
    ORDER BY partition_number, partition_id
)
SELECT server_id, captured_at, database_id, object_id, index_id,
       CASE WHEN type_desc IN ('CLUSTERED COLUMNSTORE', 'NONCLUSTERED COLUMNSTORE')
            THEN format('DATA_COMPRESSION={}, COMPRESSION_DELAY = {}', data_compression_desc, compression_delay)
            WHEN type_desc IS NOT NULL
            THEN format('PAD_INDEX = {}, ALLOW_PAGE_LOCKS = {}, ALLOW_ROW_LOCKS = {}, STATISTICS_NORECOMPUTE = {}, '
                        || 'IGNORE_DUP_KEY = {}, {}SORT_IN_TEMPDB = ON, FILLFACTOR ={}',
                        if(is_padded, 'ON', 'OFF'), if(allow_page_locks, 'ON', 'OFF'), if(allow_row_locks, 'ON', 'OFF'),
                        if(is_statistics, 'ON', 'OFF'), if(ignore_dup_key, 'ON', 'OFF'),
                        if(data_compression = 0, '', format('DATA_COMPRESSION={}, ', data_compression_desc)),
                        if(fill_factor = 0, 100, fill_factor))
       END AS index_options
FROM user_table_indexes
JOIN first_partitions USING (server_id, captured_at, database_id, object_id, index_id)
WHERE type_code > 0 AND filegroup_name IS NOT NULL AND NOT is_ms_shipped AND lower(table_name) != 'sysdiagrams'
