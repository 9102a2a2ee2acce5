-- Each server's newest complete capture.
SELECT * FROM complete_captures QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id)
