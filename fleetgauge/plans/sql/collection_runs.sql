-- What each of three scheduled runs loads for each server.
WITH due AS (
    SELECT server_id, captured_at, run_time
    FROM complete_captures
    ASOF JOIN range(TIMESTAMP '2024-03-09 06:00:00', TIMESTAMP '2024-03-12', INTERVAL 1 DAY) runs (run_time)
        ON exported_at <= run_time
),
touched AS (
    SELECT DISTINCT server_id, run_time, index_hash, server_start_time,
           run_time = min(run_time) OVER (PARTITION BY index_hash, server_start_time) AS is_new
    FROM index_observations JOIN due USING (server_id, captured_at)
),
work AS (
    SELECT * FROM due
    UNION ALL BY NAME SELECT server_id, run_time, is_new FROM touched
    UNION ALL BY NAME SELECT f.server_id, run_time, file_id
    FROM file_history f JOIN due ON due.server_id = f.server_id AND captured_at = capture_date
)
SELECT run_time, server_id, count(captured_at) AS captures_loaded, max(captured_at) AS newest_capture,
       count(*) FILTER (is_new) AS index_rows_inserted, count(*) FILTER (NOT is_new) AS index_rows_updated,
       count(file_id) AS file_rows_appended
FROM work
GROUP BY ALL
