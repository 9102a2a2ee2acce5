-- The file history, with the one of two runs that writes each row.
SELECT f.*, if(exported_at < TIMESTAMP '2024-03-04', 1, 2) AS load_run
FROM file_history f JOIN complete_captures c ON c.server_id = f.server_id AND c.captured_at = f.capture_date
