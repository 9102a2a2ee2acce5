-- The space of the newest captures at four levels.
SELECT CASE grouping(server_id, database_id, file_type)
           WHEN 0 THEN 'file_type' WHEN 1 THEN 'database' WHEN 3 THEN 'server' ELSE 'fleet' END AS rollup_level,
       server_id, database_id, file_type, count(*) AS file_count, sum(current_size_mb)::DECIMAL(18, 2) AS size_mb,
       sum(space_used_mb)::DECIMAL(18, 2) AS used_mb, sum(free_space_mb)::DECIMAL(18, 2) AS free_mb
FROM file_history
SEMI JOIN (SELECT server_id, captured_at AS capture_date FROM newest_captures) USING (server_id, capture_date)
GROUP BY ROLLUP (server_id, database_id, file_type)
HAVING file_count > 0
