-- Every day of each server, with its newest capture up to that day.
WITH totals AS (
    SELECT server_id, capture_date, count(*) AS file_count,
           sum(current_size_mb)::DECIMAL(18, 2) AS size_mb, sum(space_used_mb)::DECIMAL(18, 2) AS used_mb
    FROM file_history
    GROUP BY ALL
),
calendar AS (
    SELECT server_id, unnest(generate_series(
        min(capture_date)::DATE, (SELECT max(capture_date)::DATE FROM totals), INTERVAL 1 DAY))::DATE AS storage_day
    FROM totals
    GROUP BY server_id
),
series AS (
    SELECT c.*, capture_date, capture_date::DATE < storage_day AS is_carried, file_count, size_mb, used_mb
    FROM calendar c ASOF JOIN totals t ON t.server_id = c.server_id AND storage_day + INTERVAL 1 DAY > capture_date
)
SELECT s.*, (s.size_mb - w.size_mb)::DECIMAL(18, 2) AS week_growth_mb
FROM series s LEFT JOIN series w ON w.server_id = s.server_id AND w.storage_day = s.storage_day - 7
