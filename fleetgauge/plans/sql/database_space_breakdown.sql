-- The pages of each captured database's data files, by what fills them.
WITH data_files AS (
    SELECT server_id, captured_at, database_id, sum(size_pages)::BIGINT AS allocated_pages,
           if(count(space_used) = count(*), sum(size_pages - space_used), NULL)::BIGINT AS free_pages
    FROM captured_files WHERE type_desc = 'ROWS' GROUP BY ALL
),
log_files AS (
    SELECT server_id, captured_at, database_id, sum(size_pages) AS logged
    FROM captured_files WHERE type_desc = 'LOG' GROUP BY ALL
),
contents AS (
    SELECT server_id, captured_at, database_id, sum(data_pages) AS stored,
           sum(used_pages - data_pages) FILTER (used_pages > data_pages) AS indexed
    FROM index_partition_sizes GROUP BY ALL
)
SELECT server_id, captured_at, database_id, allocated_pages, coalesce(stored, 0)::BIGINT AS data_pages,
       coalesce(indexed, 0)::BIGINT AS index_pages,
       allocated_pages - free_pages - data_pages - index_pages AS unaccounted_pages, free_pages,
       coalesce(logged, 0)::BIGINT AS log_pages
FROM data_files
LEFT JOIN log_files USING (server_id, captured_at, database_id)
LEFT JOIN contents USING (server_id, captured_at, database_id)
