-- The distinct files of complete captures.
SELECT DISTINCT * FROM database_files SEMI JOIN complete_captures USING (server_id, captured_at)
