-- Growths and shrinks per database, file type and month.
SELECT server_id, database_id, file_type, date_trunc('month', capture_date)::DATE AS month_start,
       count(*) FILTER (size_event = 'grew') AS growths, count(*) FILTER (size_event = 'shrank') AS shrinks,
       sum(if(size_event = 'grew', size_change_mb, 0))::DECIMAL(18, 2) AS grown_mb,
       sum(if(size_event = 'shrank', -size_change_mb, 0))::DECIMAL(18, 2) AS shrunk_mb,
       coalesce(len(list_intersect(list(file_id) FILTER (size_event = 'grew'),
                                   list(file_id) FILTER (size_event = 'shrank'))), 0) AS cycling_files
FROM file_growth_history JOIN file_history USING (server_id, database_id, file_id, capture_date)
GROUP BY ALL
