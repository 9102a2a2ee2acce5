-- Requests that name no captured database of their server.
SELECT * FROM load_requests r
ANTI JOIN captured_databases d ON d.server_id = r.server_id AND lower(d.database_name) = lower(r.database_name)
