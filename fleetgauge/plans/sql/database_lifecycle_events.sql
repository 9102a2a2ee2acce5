-- The differences between the databases of each server's successive captures.
WITH visits AS (
    SELECT server_id, captured_at AS visit,
           lag(captured_at) OVER (PARTITION BY server_id ORDER BY captured_at) AS previous_capture
    FROM complete_captures
    QUALIFY previous_capture IS NOT NULL
),
sides AS (
    SELECT * FROM (SELECT *, unnest([visit, previous_capture]) AS captured_at FROM visits)
    JOIN captured_databases USING (server_id, captured_at)
    JOIN database_last_restore USING (server_id, captured_at, database_id, database_name)
),
events AS (
    SELECT server_id, database_id, visit AS captured_at,
           unnest([CASE WHEN b.captured_at IS NULL THEN 'created' WHEN n.captured_at IS NULL THEN 'dropped'
                        WHEN n.database_name != b.database_name THEN 'renamed' END,
                   CASE WHEN n.create_date != b.create_date THEN 'replaced' END,
                   CASE WHEN n.last_restored > b.last_restored AND n.last_restored > n.create_date
                             AND n.last_restored > previous_capture THEN 'restored' END,
                   CASE WHEN b.state_code = 0 AND n.state_code != 0 THEN 'went_offline'
                        WHEN b.state_code != 0 AND n.state_code = 0 THEN 'came_online' END]) AS event_type,
           previous_capture, n.database_name, b.database_name AS previous_name
    FROM (SELECT * FROM sides WHERE captured_at = visit) n
    FULL JOIN (SELECT * FROM sides WHERE captured_at = previous_capture) b
        USING (server_id, database_id, visit, previous_capture)
)
SELECT * FROM events WHERE event_type IS NOT NULL
