-- The distinct databases of complete captures.
SELECT DISTINCT * FROM server_databases SEMI JOIN complete_captures USING (server_id, captured_at)
