-- Each uptime of each server, and the unobserved time before the next.
WITH uptimes AS (
    SELECT server_id, server_start_time, count(*) AS captures,
           min(captured_at) AS first_capture, max(captured_at) AS last_capture,
           lead(server_start_time) OVER (PARTITION BY server_id ORDER BY server_start_time) AS next_start_time
    FROM complete_captures
    GROUP BY server_id, server_start_time
)
SELECT *,
       CASE WHEN next_start_time < last_capture THEN 0
            ELSE (epoch_us(next_start_time) - epoch_us(last_capture)) / 3600e6 END AS unobserved_hours,
       last_capture = max(last_capture) OVER (PARTITION BY server_id) AS is_current
FROM uptimes
