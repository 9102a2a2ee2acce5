-- How many files of each capture the fleet load accepts and rejects.
SELECT server_id, captured_at, count(*) FILTER (is_accepted) AS rows_appended,
       count(*) FILTER (NOT is_accepted) AS rows_quarantined
FROM (
    SELECT server_id, capture_date AS captured_at, true AS is_accepted FROM file_history
    UNION ALL SELECT server_id, captured_at, false FROM quarantined_rows WHERE history_name = 'file'
)
GROUP BY ALL
