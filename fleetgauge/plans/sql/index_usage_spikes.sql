-- Read rates above five times the median of the 7 to 14 rates before them.
SELECT server_id, database_id, object_id, index_id, captured_at, reads_per_day,
       median(reads_per_day) OVER earlier AS usual_reads_per_day,
       reads_per_day / nullif(usual_reads_per_day, 0) AS spike_factor
FROM index_usage_trend
WHERE reads_per_day IS NOT NULL
WINDOW earlier AS (
    PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at
    ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 7 AND usual_reads_per_day > 0 AND spike_factor > 5 + 1e-9
