-- Each file's newest row with the slope of its used space.
WITH fits AS (
    SELECT server_id, database_id, file_id, max(capture_date) AS capture_date, count(space_used_mb) AS samples,
           regr_slope(space_used_mb, epoch_us(capture_date) / 86400e6) AS slope
    FROM file_history
    GROUP BY ALL
)
SELECT server_id, database_id, file_id, capture_date, current_size_mb, space_used_mb, free_space_mb, samples,
       CASE WHEN samples > 1 THEN if(abs(slope) < 0.000001, 0, slope) END AS used_mb_per_day,
       CASE WHEN used_mb_per_day > 0 THEN if(free_space_mb < 0, 0, free_space_mb / used_mb_per_day) END
           AS days_until_full,
       percent_free < 10 AS low_space
FROM fits JOIN file_history USING (server_id, database_id, file_id, capture_date)
