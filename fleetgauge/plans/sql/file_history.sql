-- The file history of the fleet load.
SELECT * FROM possible_file_history f
SEMI JOIN database_worklist w
    ON w.server_id = f.server_id AND w.captured_at = f.capture_date AND w.database_id = f.database_id
