-- The indexes of each server's last capture up to a point in time.
SELECT server_id, database_id, object_id, index_id, index_name, user_seeks, user_scans, user_lookups, user_updates,
       create_statement
FROM index_states
SEMI JOIN (
    SELECT server_id, max(captured_at) AS captured_at FROM complete_captures
    WHERE captured_at <= TIMESTAMP '2024-02-19 12:00:00' GROUP BY server_id
) USING (server_id, captured_at)
