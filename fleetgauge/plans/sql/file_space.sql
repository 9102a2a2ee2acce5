-- Megabytes and percentages, worked out in whole hundredths and rounded half away from zero.
WITH hundredths AS (
    SELECT server_id, captured_at, database_id, file_id, size_pages::HUGEINT AS size, size - space_used AS free,
           round(size_pages * 0.78125)::HUGEINT AS current_size_mb,
           round(space_used * 0.78125)::HUGEINT AS space_used_mb,
           round((size_pages - space_used) * 0.78125)::HUGEINT AS free_space_mb,
           CASE WHEN greatest(abs(current_size_mb), abs(space_used_mb)) < 1e10
                THEN sign(space_used_mb) * (20000 * abs(space_used_mb) + abs(current_size_mb))
                     // nullif(2 * current_size_mb, 0)
           END AS percent_used,
           sign(free) * (20000 * abs(free) + abs(size)) // nullif(2 * size, 0) AS percent_free
    FROM captured_files
)
SELECT server_id, captured_at, database_id, file_id,
       try_cast(COLUMNS('.*_mb|percent_.*')::DECIMAL(30, 0) * 0.01 AS DECIMAL(10, 2)) AS '\0'
FROM hundredths
