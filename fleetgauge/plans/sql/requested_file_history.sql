-- The file history of the load by request.
SELECT * FROM possible_file_history f
SEMI JOIN load_requests r ON r.server_id = f.server_id AND lower(r.database_name) = lower(f.database_name)
