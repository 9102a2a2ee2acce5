-- The file history by week.
SELECT server_id, database_id, file_id, date_trunc('week', capture_date)::DATE AS week_start, count(*) AS captures,
       last(f.current_size_mb ORDER BY capture_date) AS size_mb, last(f.space_used_mb ORDER BY capture_date) AS used_mb,
       max(f.space_used_mb) AS peak_used_mb, min(percent_free) AS min_percent_free,
       count(*) FILTER (size_event = 'grew') AS growths,
       coalesce(sum(size_change_mb) FILTER (size_event = 'grew'), 0)::DECIMAL(18, 2) AS grown_mb
FROM file_history f JOIN file_growth_history USING (server_id, database_id, file_id, capture_date)
GROUP BY ALL
