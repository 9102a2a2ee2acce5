-- One row per complete capture.
SELECT DISTINCT * FROM server_info
