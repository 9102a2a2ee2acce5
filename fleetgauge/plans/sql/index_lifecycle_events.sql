-- The differences between the indexes of each database's successive visits.
WITH visits AS (
    SELECT server_id, database_id, captured_at AS visit,
           lag(captured_at) OVER (PARTITION BY server_id, database_id ORDER BY captured_at) AS previous_capture
    FROM captured_databases
    WHERE state_code = 0
    QUALIFY previous_capture IS NOT NULL
),
sides AS (
    SELECT * FROM (SELECT *, unnest([visit, previous_capture]) AS captured_at FROM visits)
    JOIN captured_indexes USING (server_id, database_id, captured_at)
),
events AS (
    SELECT server_id, database_id, object_id, index_id, visit AS captured_at,
           unnest([CASE WHEN b.captured_at IS NULL THEN 'created' WHEN n.captured_at IS NULL THEN 'dropped'
                        WHEN n.index_name IS DISTINCT FROM b.index_name THEN 'renamed' END,
                   CASE WHEN n.is_disabled != b.is_disabled THEN if(n.is_disabled, 'disabled', 'enabled') END])
               AS event_type,
           previous_capture, n.index_name, b.index_name AS previous_name
    FROM (SELECT * FROM sides WHERE captured_at = visit) n
    FULL JOIN (SELECT * FROM sides WHERE captured_at = previous_capture) b
        USING (server_id, database_id, object_id, index_id, visit, previous_capture)
)
SELECT * FROM events WHERE event_type IS NOT NULL
