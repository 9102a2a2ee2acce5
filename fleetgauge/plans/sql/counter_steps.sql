-- Each counter reading with the one before it, if that lies in the same uptime.
SELECT *,
       if(lag(server_start_time) OVER series = server_start_time,
          lag(COLUMNS('^user_.*|captured_at')) OVER series, NULL) AS 'previous_\0'
FROM index_counters
WINDOW series AS (PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at)
