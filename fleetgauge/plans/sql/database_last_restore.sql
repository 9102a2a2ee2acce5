-- The last restore of each captured database, or else its creation.
SELECT d.server_id, d.captured_at, database_id, database_name,
       max(coalesce(restore_date, create_date)) AS last_restored, count(r.server_id) > 0 AS was_restored
FROM captured_databases d
LEFT JOIN restore_history r
    ON r.server_id = d.server_id AND r.captured_at = d.captured_at
    AND lower(destination_database_name) = lower(database_name)
GROUP BY ALL
