-- The distinct indexes of complete captures.
SELECT DISTINCT * FROM db_indexes SEMI JOIN complete_captures USING (server_id, captured_at)
