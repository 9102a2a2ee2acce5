-- Rows per index; pages and size per partition.
SELECT server_id, captured_at, database_id, object_id, index_id, partition_number,
       sum(sum(row_count)) OVER (PARTITION BY server_id, captured_at, database_id, object_id, index_id)::BIGINT
           AS row_count,
       sum(used_page_count)::BIGINT AS used_pages,
       sum(lob_used_page_count + row_overflow_used_page_count + if(index_id < 2, in_row_data_page_count, 0))::BIGINT
           AS data_pages,
       round(if(used_pages > data_pages, used_pages - data_pages, 0) * 0.0078125, 2)::DECIMAL(18, 2) AS index_size_mb
FROM captured_indexes
LEFT JOIN (SELECT DISTINCT * FROM index_partitions) USING (server_id, captured_at, database_id, object_id, index_id)
GROUP BY server_id, captured_at, database_id, object_id, index_id, partition_number
