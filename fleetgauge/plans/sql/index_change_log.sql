-- Runs of a server's successive captures that show an index in one state. Within a run, the capture's number and the
-- count of captures in that state so far rise together.
WITH numbered AS (
    SELECT server_id, captured_at, row_number() OVER (PARTITION BY server_id ORDER BY captured_at) AS n
    FROM complete_captures
),
islands AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY server_id, database_id, object_id, index_id, server_start_time, index_name, create_statement,
                     user_seeks, user_scans, user_lookups, user_updates
        ORDER BY n) AS island
    FROM index_states JOIN numbered USING (server_id, captured_at)
)
SELECT * EXCLUDE (island) FROM (
    SELECT server_id, database_id, object_id, index_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
           count(*) AS captures, server_start_time, index_name, user_seeks, user_scans, user_lookups, user_updates,
           create_statement, island
    FROM islands GROUP BY ALL
)
